"""Line-level deduplication across documents, for boilerplate like menus, footers and licence notices.

Lines are shuffled as 128-bit hashes, range-partitioned and sorted by hash, document and position.
This avoids skew: even a line found in a third of the corpus is spread over as many tasks as needed.
Each task streams through its rows, keeping the first document per hash and dropping the rest. The
result is a compressed bitmap per document, and the text is only read again to apply it.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import as_bytes, changes, slice_batches
from rollbook.llm.frames import (
    select_texts_with_id,
    checkpoint_and_release,
    join_doc_results,
)
from rollbook.llm.words import CONTINUATION_BYTES, text_or_empty
from rollbook.operators.relational import join_lookup

_LINE_HASH_SCHEMA = "hash binary, doc_id long, position int"


@dataclass(frozen=True)
class LineDedupRules:
    """Line deduplication settings. A line's key is the stripped line with A-Z lowercased.

    A key of at least ``min_chars`` code points that appears in at least ``min_docs`` documents is
    kept in only one of them: the one with the maximum id if ``keep_last``, otherwise the minimum.
    """

    min_chars: int = 20
    min_docs: int = 3
    keep_last: bool = True


def drop_duplicate_lines(
    docs: DataFrame, rules: LineDedupRules = LineDedupRules()
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add ``n_lines`` and ``n_dropped``, keeping all rows.

    A null or empty text counts as one empty line and is left unchanged. Text in rows with a null
    id is also left unchanged. Duplicate rows count as one document and all get the same text.
    """
    return apply_bitmaps(docs, build_keep_bitmaps(docs, rules))


def build_keep_bitmaps(
    docs: DataFrame, rules: LineDedupRules = LineDedupRules()
) -> DataFrame:
    """Return ``doc_id``, ``n_dropped`` and ``bitmap`` for each document with lines to drop.

    The bitmap is zlib-compressed and has one bit per line, most significant bit first.
    A line is kept if its bit is set or its position is past the end of the bitmap.
    """
    line_hashes = checkpoint_and_release(
        select_texts_with_id(docs).mapInArrow(
            partial(_hash_lines, rules), _LINE_HASH_SCHEMA
        )
    )
    sort_keys = [
        "hash",
        F.desc("doc_id") if rules.keep_last else F.asc("doc_id"),
        "position",
    ]
    flagged = checkpoint_and_release(
        line_hashes.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(_mark_duplicate_lines, rules),
            f"{_LINE_HASH_SCHEMA}, frequent boolean, dropped boolean",
        )
    )
    dropped = flagged.where("dropped").select("doc_id", "position")
    dropped = dropped.union(
        _resolve_batch_boundaries(flagged.where("NOT dropped"), rules)
    )
    positions = dropped.groupBy("doc_id").agg(
        F.collect_set("position").alias("positions")
    )
    return checkpoint_and_release(
        positions.select(
            "doc_id",
            F.size("positions").cast("long").alias("n_dropped"),
            F.arrow_udf(_encode_bitmaps, "binary")("positions").alias("bitmap"),
        )
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter lines using the output of ``build_keep_bitmaps``. Only the bitmaps leave the JVM."""
    lines = F.split(text_or_empty(), "\n")

    def build_columns(result: Column) -> dict[str, Column]:
        kept_lines = F.filter(
            lines, lambda _, i: F.coalesce(F.get(result["keep"], i), F.lit(True))
        )
        return {
            "text": F.when(result.isNull(), F.col("text")).otherwise(
                F.array_join(kept_lines, "\n")
            ),
            "n_lines": F.size(lines).cast("long"),
            "n_dropped": F.zeroifnull(result["n_dropped"]),
        }

    keep_mask = F.arrow_udf(_decode_bitmaps, "array<boolean>")("bitmap").alias("keep")
    return join_doc_results(
        docs, bitmaps.select("doc_id", "n_dropped", keep_mask), build_columns
    )


def _hash_lines(
    rules: LineDedupRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fast_path_min_bytes = 4 * rules.min_chars
    for batch in slice_batches(batches):
        hashes, rows, positions = [], [], []
        for row, text_bytes in enumerate(as_bytes(batch["text"])):
            for position, line in enumerate(text_bytes.lower().split(b"\n")):
                key = line.strip()
                if (
                    len(key) >= fast_path_min_bytes
                    or _count_code_points(key) >= rules.min_chars
                ):
                    hashes.append(xxhash.xxh3_128_digest(key))
                    rows.append(row)
                    positions.append(position)
        yield pa.record_batch(
            {
                "hash": pa.array(hashes, pa.binary()),
                "doc_id": batch["doc_id"].take(pa.array(rows, pa.int32())),
                "position": pa.array(positions, pa.int32()),
            }
        )


def _count_code_points(key: bytes) -> int:
    return len(key.translate(None, CONTINUATION_BYTES))


def _mark_duplicate_lines(
    rules: LineDedupRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the ``dropped`` lines of each sorted batch, plus unresolved lines at its boundaries.

    Only a batch's first and last hash can span other batches. For each of those, fewer than
    ``min_docs`` documents remain unresolved, or just the first if the batch alone reaches ``min_docs``.
    """
    for batch in batches:
        hash_ids = batch["hash"].dictionary_encode().indices.to_numpy()
        doc_ids = batch["doc_id"].to_numpy()
        is_frequent = (
            np.bincount(hash_ids[changes(hash_ids, doc_ids)]) >= rules.min_docs
        )[hash_ids]
        is_dropped = is_frequent & (doc_ids != doc_ids[changes(hash_ids)][hash_ids])
        is_boundary = (hash_ids == hash_ids[0]) | (hash_ids == hash_ids[-1])
        flagged = batch.append_column("frequent", pa.array(is_frequent))
        yield flagged.append_column("dropped", pa.array(is_dropped)).filter(
            is_dropped | is_boundary
        )


def _resolve_batch_boundaries(
    boundary_lines: DataFrame, rules: LineDedupRules
) -> DataFrame:
    retained_doc_id = F.max("doc_id") if rules.keep_last else F.min("doc_id")
    is_frequent = F.bool_or("frequent") | (F.count_distinct("doc_id") >= rules.min_docs)
    hash_stats = boundary_lines.groupBy("hash").agg(
        retained_doc_id.alias("keeper"), is_frequent.alias("shared")
    )
    frequent_lines = join_lookup(
        boundary_lines, hash_stats.where("shared"), ["hash"], "inner"
    )
    return frequent_lines.where("doc_id != keeper").select("doc_id", "position")


def _encode_bitmaps(positions: pa.Array) -> pa.Array:
    def encode(dropped_positions: np.ndarray) -> bytes:
        return zlib.compress(~np.packbits(np.bincount(dropped_positions)))

    return pa.array(map(encode, positions.to_numpy(zero_copy_only=False)), pa.binary())


def _decode_bitmaps(bitmaps: pa.Array) -> pa.Array:
    def decode(bitmap: bytes) -> np.ndarray:
        return np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8)).view(
            bool
        )

    return pa.array(map(decode, as_bytes(bitmaps)), pa.list_(pa.bool_()))
