"""NumPy and Arrow helpers shared by the executor-side code of several operators."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is processed in slices of about this size to bound Python worker memory.
SLICE_BYTES = 2 << 20


def slices(values: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    """Split a string, binary or list array into slices of about ``limit`` bytes."""
    if pa.types.is_list(values.type):
        sizes = (
            pc.list_value_length(values).to_numpy() * values.type.value_type.byte_width
        )
    else:
        sizes = pc.binary_length(values).to_numpy()
    return runs(lengths_to_offsets(sizes)[:-1] // limit)


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``limit`` bytes of ``column``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slices(batch[column], limit)
    )


def as_bytes(values: pa.Array) -> np.ndarray:
    """Convert string or binary values to Python bytes without requiring valid UTF-8."""
    return values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    changed = np.ones(len(columns[0]), dtype=bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def runs(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal values."""
    bounds = [*np.flatnonzero(changes(values)).tolist(), len(values)]
    return [slice(start, stop) for start, stop in pairwise(bounds)]


def factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes, in order of first appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy()


def factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Encode pairs of integers as zero-based codes. Inputs must be between 0 and 2^31."""
    return factorize(first.astype(np.int64) << 32 | second)


def is_duplicated(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the codes that occur more than once. Expects ``factorize`` output."""
    return (np.bincount(codes) > 1)[codes]


def representative_indices(codes: np.ndarray) -> np.ndarray:
    """Return the index of one occurrence of each code. Expects ``factorize`` output."""
    indices = np.empty(codes.max(initial=-1) + 1, np.int64)
    indices[codes] = np.arange(len(codes))
    return indices


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix in which each input bit affects both high and low bits."""
    mixed = (values ^ (values >> 32)) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> 29)
