"""Hilbert curve sort keys that place documents with similar tokens close together."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollbook.llm.arrays import mix_hash64

_HASHED_DIMENSIONS = 256
_CURVE_DIMENSIONS = 6
_BITS_PER_DIMENSION = 10


def compute_curve_keys(token_ids: pa.ListArray, seed: int) -> np.ndarray:
    """Return a Hilbert key per document from a random projection of its feature-hashed tokens."""
    flat_ids = token_ids.flatten().to_numpy()
    row_indices = pc.list_parent_indices(token_ids).to_numpy()
    vocab_ids = np.arange(flat_ids.max(initial=0) + 1, dtype=np.uint64)
    buckets = (mix_hash64(vocab_ids) % _HASHED_DIMENSIONS).astype(np.int16)[flat_ids]
    num_bins = len(token_ids) * _HASHED_DIMENSIONS
    counts = np.bincount(row_indices * _HASHED_DIMENSIONS + buckets, minlength=num_bins)
    vectors = np.sqrt(counts.reshape(-1, _HASHED_DIMENSIONS))
    vectors -= vectors.mean(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-9)
    projection = np.random.default_rng(seed).standard_normal(
        (_HASHED_DIMENSIONS, _CURVE_DIMENSIONS)
    )
    # The projections are roughly standard normal, so this maps them almost uniformly onto [0, 1].
    coords = (1 + np.tanh(0.85 * vectors @ projection)) / 2
    return hilbert_keys(
        (coords * (2**_BITS_PER_DIMENSION - 1)).round().astype(np.int64),
        _BITS_PER_DIMENSION,
    )


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``bits``-bit coordinates (Skilling, AIP 707, 2004)."""
    axes = points.T.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys, parity = np.zeros((2, len(points)), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= axis >> level & 1
            keys = keys << 1 | parity
    return keys
