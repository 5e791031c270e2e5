"""Shingle sets and their parity sketches.

A parity sketch XORs each element of a set into a bucket selected by the element's hash. Elements
shared by two sets cancel out, so the Hamming distance between their sketches is a lower bound on
the size of their symmetric difference.

Two layouts are used. In a *wide* sketch each bucket is a 64-bit word, selective enough to serve as
a join key across billions of documents. In a *folded* sketch each bucket is a single bit, and the
distance is computed with a popcount.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollbook.llm.arrays import changes, lengths_to_offsets, concat_ranges, mix_hash64
from rollbook.llm.words import FlattenedWords

_MIN_BAND = 6
_EXTRA_PARTS = 32
_SKETCH_BITS_PER_ELEMENT = 8


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased; a shorter text forms a
    single shingle. Shingles are compared by 64-bit hash.
    """

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent from 1 to 100"
            )

    def shingle_sets(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's distinct shingle hashes in ascending order."""
        words = FlattenedWords(pc.ascii_lower(texts))
        counts = np.where(
            words.counts > 0, np.maximum(words.counts - self.shingle_words, 0) + 1, 0
        )
        starts = concat_ranges(words.offsets[:-1], counts)
        hashes = words.phrase_hashes(self.shingle_words)[starts].view(np.int64)
        for start, stop in pairwise(lengths_to_offsets(counts).tolist()):
            hashes[start:stop].sort()
        rows = words.rows[starts]
        distinct = changes(rows, hashes)
        sizes = np.bincount(rows[distinct], minlength=len(texts))
        return pa.ListArray.from_arrays(lengths_to_offsets(sizes), hashes[distinct])

    def allows(self, difference: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        """Check whether sets with this symmetric difference and total size meet the threshold."""
        return difference * (100 + self.percent) <= size_sum * (100 - self.percent)

    def signatures(self, sets: pa.ListArray) -> pa.RecordBatch:
        """Return the bucket values of each set's wide sketch, per size band, as join keys.

        The sketch of a similar set differs in at most ``slack`` buckets, so by the pigeonhole
        principle it shares at least one of any ``slack`` + 1 signatures. Empty buckets would match
        everywhere and are omitted. A sketch left with too few signatures gets one fallback signature
        representing all empty buckets. ``spare`` is the number of signatures beyond ``slack`` + 1.
        """
        sizes = get_set_sizes(sets)
        min_bands, n_bands = self._bands(sizes)
        rows = np.repeat(np.arange(len(sets)), n_bands)
        bands = concat_ranges(min_bands, n_bands)
        slack = self._slack(np.minimum(sizes[rows], 1 << bands))
        widths = 2 * self._slack(1 << bands) + _EXTRA_PARTS

        sketch_ids, elements = _flatten_sets(sets.take(rows))
        buckets = (elements >> 32) * widths[sketch_ids] >> 32
        starts = np.flatnonzero(changes(sketch_ids, buckets))
        parities = np.bitwise_xor.reduceat(mix_hash64(elements.view(np.uint64)), starts)
        n_filled = np.bincount(sketch_ids[starts], minlength=len(rows))
        sparse_ids = np.flatnonzero(n_filled <= slack)
        parent_ids = np.concatenate([sketch_ids[starts], sparse_ids])
        parities = np.concatenate(
            [parities.view(np.int64), np.zeros(len(sparse_ids), np.int64)]
        )
        columns = {"row": rows, "band": bands, "spare": n_filled - slack - 1}
        metadata = pa.record_batch(
            {name: v.astype(np.int32) for name, v in columns.items()}
        )
        return metadata.take(parent_ids).append_column(
            "signature", pa.array(parities + bands[parent_ids])
        )

    def _bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's lowest size band and the number of bands it is assigned to.

        Band b covers sizes up to 2^b. A pair is compared in the band of its smaller set, so a set
        is assigned to every band from that of its smallest possible match up to its own.
        """
        min_bands = _size_band(-(-sizes * self.percent // 100))
        return min_bands, np.where(sizes > 0, _size_band(sizes) - min_bands + 1, 0)

    def _slack(self, smaller_size: np.ndarray) -> np.ndarray:
        return smaller_size * (100 - self.percent) // self.percent


def build_parity_sketches(sets: pa.ListArray) -> np.ndarray:
    """Build one row of parity bits per set, wide enough that differences rarely cancel out."""
    width = int(get_set_sizes(sets).max()) * _SKETCH_BITS_PER_ELEMENT // 64 + 1
    rows, elements = _flatten_sets(sets)
    sketches = np.zeros(len(sets) * width, np.int64)
    np.bitwise_xor.at(
        sketches, rows * width + (elements >> 6) % width, 1 << (elements & 63)
    )
    return sketches.view(np.uint64).reshape(len(sets), width)


def hamming_distances(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.bitwise_count(others ^ sketch).sum(axis=1, dtype=np.int64)


def get_set_sizes(sets: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(sets).to_numpy().astype(np.int64)


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.maximum(np.frexp(sizes - 1)[1], _MIN_BAND).astype(np.int64)


def _flatten_sets(sets: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.repeat(np.arange(len(sets)), get_set_sizes(sets)),
        sets.flatten().to_numpy(),
    )
