"""Deduplicate substrings across documents using prefix-partitioned suffix trees.

The suffix tree of a corpus does not fit on one machine, but its subtrees are independent (Mansour
et al., "ERA", VLDB 2011), so suffixes are grouped by their leading words. Group sizes are computed
first, and groups too large for a task's memory are repartitioned by a longer prefix until all fit.
Each task then builds the subtrees for its group, whose deep internal nodes identify the repeats.

Shuffling every suffix with its next 13 words would shuffle the corpus 13 times, so the tree is
sparse. In each window of ``min_words`` words, only the suffix with the smallest prefix hash becomes
a leaf: the window's minimizer, or *anchor*. Identical windows select the same anchor, so no repeat
is missed, and adjacent windows usually share one. Each anchor is shuffled as a *fragment*, the span
of text its windows cover. Hashes are used only for partitioning; the trees compare actual words.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import (
    as_bytes,
    changes,
    is_duplicated,
    factorize_pairs,
    lengths_to_offsets,
    slice_batches,
)
from rollbook.llm.blocks import BlockPacker
from rollbook.llm.frames import (
    select_texts_with_id,
    checkpoint_and_release,
    join_doc_results,
)
from rollbook.llm.words import FlattenedWords
from rollbook.operators.relational import join_lookup, union_all
from rollbook.runtime import get_shuffle_partitions

MIN_WORDS = 13
GROUP_BYTES = 16 << 20

_MIN_PREFIX_WORDS = 3
_SPAN_SCHEMA = "doc_id long, start long, stop long"
_FRAGMENT_SCHEMA = pa.schema(
    {
        "group": pa.int32(),
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "anchor": pa.int16(),
        "text": pa.string(),
    }
)
_PADDED_WORD_PATTERN = re.compile(rb"\s*\S+\s*")


def remove_repeated_spans(
    docs: DataFrame, min_words: int = MIN_WORDS, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Remove the ``find_repeated_spans`` matches from ``text`` and add an ``n_removed`` word count.

    Each word is removed with its trailing whitespace; all other formatting is preserved. Null texts,
    texts shorter than ``min_words`` words and rows with a null id are unchanged. Duplicate rows are
    treated as one document and all get the same text.
    """

    def build_columns(spans: Column) -> dict[str, Column]:
        starts, stops = spans["starts"], spans["stops"]
        affected_text = F.when(spans.isNotNull(), F.col("text"))
        deduped_text = F.arrow_udf(_remove_spans, "binary")(
            affected_text, starts, stops
        ).cast("string")
        lengths = F.zip_with(starts, stops, lambda start, stop: stop - start)
        n_removed = F.aggregate(lengths, F.lit(0).cast("long"), lambda acc, x: acc + x)
        return {
            "text": F.coalesce(deduped_text, "text"),
            "n_removed": F.zeroifnull(n_removed),
        }

    return join_doc_results(
        docs, find_repeated_spans(docs, min_words, group_bytes), build_columns
    )


def find_repeated_spans(
    docs: DataFrame, min_words: int = MIN_WORDS, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Return the maximal repeated spans per ``doc_id`` as word offsets ``starts`` and ``stops``.

    Offsets are zero-based. A word is repeated if it is covered by a window of ``min_words`` words
    that also occurs in a document with a smaller id. Documents with only internal repeats are
    omitted. Each subtree is built from at most ``group_bytes`` of text; this limit does not affect
    the result.
    """
    texts = select_texts_with_id(docs).withColumn("start", F.lit(0))
    span_dfs = []
    for prefix_words in _prefix_lengths(min_words):
        packer = BlockPacker(
            _FRAGMENT_SCHEMA, _group_count(texts, min_words, prefix_words, group_bytes)
        )
        forest = _SuffixForest(min_words, prefix_words, packer)
        sizes = texts.mapInArrow(forest.count, "group int, bytes long").groupBy("group")
        oversized = checkpoint_and_release(
            sizes.agg(F.sum("bytes").alias("bytes")).where(f"bytes > {group_bytes:d}")
        )
        blocks = packer.blocks(texts, forest.fragments)
        groups = blocks.join(oversized, "group", "left_anti").groupBy("group")
        span_dfs.append(
            checkpoint_and_release(
                groups.applyInArrow(lambda table: forest.repeats(table), _SPAN_SCHEMA)
            )
        )
        if oversized.isEmpty():
            break
        deferred = blocks.join(oversized, "group", "left_semi")
        texts = checkpoint_and_release(
            deferred.mapInArrow(forest.as_texts, "doc_id long, text string, start int")
        )
    else:
        span_dfs.append(_find_duplicate_windows(texts, min_words))
    return _merge_spans(union_all(span_dfs))


def _prefix_lengths(min_words: int) -> Iterator[int]:
    length = _MIN_PREFIX_WORDS
    while length < min_words:
        yield length
        length = 2 * length + 1
    yield min_words


def _group_count(
    texts: DataFrame, min_words: int, prefix_words: int, group_bytes: int
) -> int:
    """Estimate the number of groups needed for an average size of half of ``group_bytes``."""
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    anchors_per_word = 2 / (min_words - prefix_words + 2)
    shuffle_bytes = text_bytes * (1 + (min_words - 1) * anchors_per_word)
    return max(
        math.ceil(2 * shuffle_bytes / group_bytes),
        get_shuffle_partitions(texts.sparkSession),
    )


@dataclass(frozen=True)
class _SuffixForest:
    """Suffix subtrees rooted at prefixes of a fixed length, hash-partitioned into groups."""

    min_words: int
    prefix_words: int
    packer: BlockPacker

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the number of bytes that each batch slice would shuffle to each group."""
        for batch in slice_batches(batches):
            words = FlattenedWords(batch["text"])
            groups, starts, _, lengths = self._cut(words)
            byte_offsets = lengths_to_offsets(
                pc.binary_length(words.values).to_numpy() + 1
            )
            sizes = pa.table(
                {
                    "group": groups,
                    "bytes": byte_offsets[starts + lengths] - byte_offsets[starts],
                }
            )
            totals = sizes.group_by("group", use_threads=False).aggregate(
                [("bytes", "sum")]
            )
            yield from totals.rename_columns({"bytes_sum": "bytes"}).to_batches()

    def fragments(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        words = FlattenedWords(batch["text"])
        groups, starts, anchors, lengths = self._cut(words)
        rows = words.rows[starts]
        doc_offsets = batch["start"].to_numpy()[rows] + starts - words.offsets[rows]
        columns = [groups, batch["doc_id"].take(rows), doc_offsets, anchors - starts]
        return pa.record_batch(
            [*columns, words.phrases(starts, lengths)], _FRAGMENT_SCHEMA
        )

    def as_texts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Unpack fragments as input texts for the next pass.

        Each window belongs to exactly one fragment, so none is lost.
        """
        for batch in slice_batches(batches, "block"):
            yield self.packer.unpack(batch).select(["doc_id", "text", "start"])

    def repeats(self, blocks: pa.Table) -> pa.Table:
        """Find the span around each anchor in a group that also occurs under a smaller ``doc_id``.

        Leaves below an internal node at depth d share their next d words. They share a full window
        if they also share the preceding ``min_words`` - d words, which is checked with a second
        tree built from the reversed left contexts.
        """
        fragments = self.packer.unpack(blocks)
        words = FlattenedWords(fragments["text"])
        doc_ids = fragments["doc_id"].to_numpy()
        anchor_offsets = fragments["anchor"].to_numpy()
        anchors = words.offsets[:-1] + anchor_offsets
        root = np.zeros(len(fragments), np.int32)
        forward = _build_subtrees(
            words.codes, anchors, 1, words.counts - anchor_offsets, root, self.min_words
        )
        subtrees = forward[self.prefix_words]
        context_words = self.min_words - self.prefix_words
        backward = _build_subtrees(
            words.codes, anchors - 1, -1, anchor_offsets, subtrees, context_words
        )

        left, right = np.zeros((2, len(fragments)), np.int64)
        for depth in range(self.prefix_words, self.min_words + 1):
            nodes = forward[depth]
            contexts = backward[self.min_words - depth]
            leaves = np.flatnonzero((nodes >= 0) & (contexts >= 0))
            window_ids = factorize_pairs(nodes[leaves], contexts[leaves])
            min_doc_ids = np.full(len(leaves), np.iinfo(np.int64).max)
            np.minimum.at(min_doc_ids, window_ids, doc_ids[leaves])
            duplicates = leaves[doc_ids[leaves] > min_doc_ids[window_ids]]
            left[duplicates], right[duplicates] = (
                np.maximum(left[duplicates], self.min_words - depth),
                depth,
            )
        positions = fragments["start"].to_numpy() + anchor_offsets
        spans = pa.table(
            {"doc_id": doc_ids, "start": positions - left, "stop": positions + right}
        )
        return spans.filter(right > 0)

    def _cut(
        self, words: FlattenedWords
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each fragment's group, start index, anchor index and length in words."""
        prefix_hashes = words.phrase_hashes(self.prefix_words)
        window_starts = np.flatnonzero(words.room >= self.min_words)
        # Pack each prefix's offset in the window into the low bits, so the min also gives the argmin.
        ranks = np.concatenate(
            [prefix_hashes >> 16 << 16, np.zeros(self.min_words, np.uint64)]
        )
        min_ranks = ranks[: len(words)].copy()
        for offset in range(1, self.min_words - self.prefix_words + 1):
            np.minimum(
                min_ranks, ranks[offset : offset + len(words)] | offset, out=min_ranks
            )
        anchors = window_starts + (min_ranks[window_starts] & 0xFFFF).astype(np.int64)
        run_starts = np.flatnonzero(changes(anchors))
        lengths = np.diff(run_starts, append=len(window_starts)) + self.min_words - 1
        groups = (prefix_hashes[anchors[run_starts]] % self.packer.groups).astype(
            np.int32
        )
        return groups, window_starts[run_starts], anchors[run_starts], lengths


def _build_subtrees(
    codes: np.ndarray,
    starts: np.ndarray,
    step: int,
    max_lengths: np.ndarray,
    roots: np.ndarray,
    depth: int,
) -> list[np.ndarray]:
    """Build trees top-down from ``roots``, reading up to ``max_lengths`` words from ``starts``.

    Returns, for each depth, the internal node above every leaf, or -1 once the leaf's path is
    unique. Only leaves below an internal node are extended, so the cost scales with the repeats.
    """
    levels = [roots]
    for level in range(depth):
        leaves = np.flatnonzero((levels[-1] >= 0) & (max_lengths > level))
        children = factorize_pairs(
            levels[-1][leaves], codes[starts[leaves] + step * level]
        )
        nodes = np.full_like(roots, -1)
        nodes[leaves] = np.where(is_duplicated(children), children, -1)
        levels.append(nodes)
    return levels


def _find_duplicate_windows(windows: DataFrame, min_words: int) -> DataFrame:
    """Find the windows that also occur in a document with a smaller id.

    Once the prefix spans a full window, grouping by text replaces the tree at any group size.
    """
    min_doc_ids = windows.groupBy("text").agg(F.min("doc_id").alias("owner"))
    duplicates = join_lookup(windows, min_doc_ids, ["text"], "inner").where(
        "doc_id > owner"
    )
    return duplicates.select(
        "doc_id", "start", (F.col("start") + min_words).alias("stop")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document.

    With starts and stops sorted independently, a gap occurs where a start exceeds the previous stop.
    """
    endpoints = spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("start")).alias("opens"),
        F.sort_array(F.collect_list("stop")).alias("closes"),
    )
    return endpoints.selectExpr(
        "doc_id",
        "filter(opens, (start, i) -> coalesce(start > get(closes, i - 1), true)) AS starts",
        "filter(closes, (stop, i) -> coalesce(stop < get(opens, i + 1), true)) AS stops",
    )


def _remove_spans(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
    def remove_from_text(
        text: bytes | None, starts: np.ndarray, stops: np.ndarray
    ) -> bytes | None:
        if not text or text.isspace():
            return text
        words = _PADDED_WORD_PATTERN.findall(text)
        return b"".join(
            b"".join(words[a:b]) for a, b in zip([0, *stops], [*starts, None])
        )

    spans = (column.to_numpy(zero_copy_only=False) for column in (starts, stops))
    return pa.array(map(remove_from_text, as_bytes(texts), *spans), pa.binary())
