"""Pack documents into training sequences, ordered along a space-filling curve.

Documents are range-sorted by curve key (see ``curve``) and concatenated, so documents in the same
sequence tend to be similar. The resulting token stream is split into fixed-length sequences, and
only the last one can be partial. Only keys and lengths are sorted; the tokens are shuffled once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.arrays import (
    as_bytes,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
)
from rollbook.llm.curve import compute_curve_keys
from rollbook.llm.frames import checkpoint_and_release
from rollbook.llm.tokenizing import TextEncoder
from rollbook.llm.words import text_or_empty
from rollbook.operators.relational import add_running_total
from rollbook.sources.location import Location

_TOKEN_ID_DTYPE = np.dtype("<u4")
_SLICE_BYTES = 4 << 20
_TOKENIZED_SCHEMA = "doc_id long, doc_tokens long, curve_key long, tokens binary"
_PIECE_SCHEMA = (
    "doc_id long, copy int, doc_tokens long, start long, length long, sequence_id long, "
    "offset long, ids binary"
)


@dataclass(frozen=True)
class PackingRules:
    """Sequence packing settings.

    ``tokenizer`` is the path to a ``tokenizers`` file. ``end_id`` is appended to every document.
    """

    tokenizer: str
    sequence_length: int = 2048
    end_id: int = 1
    pad_id: int = 0
    seed: int = 0


def pack_documents(docs: DataFrame, rules: PackingRules) -> DataFrame:
    """Tokenize documents and split them at sequence boundaries, returning one row per piece.

    Each piece has ``doc_id``, the document's token count ``doc_tokens``, its ``start`` and
    ``length`` within the document, its ``sequence_id`` and ``offset`` within that sequence, and its
    token ``ids`` as little-endian 32-bit integers.

    Every row is packed, including rows with a null id; null or empty text yields only the end token.
    Rows with duplicate ids, which mixing produces on purpose, are distinguished by ``copy``. Each
    copy is packed in a separate pass over the curve to keep duplicates apart. Ties on the curve key
    are broken by id.
    """
    spark = docs.sparkSession
    definition = Location(spark, rules.tokenizer).read_bytes().decode()
    shared = spark.sparkContext.broadcast({"definition": definition})
    tokenized = checkpoint_and_release(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
        .mapInArrow(partial(_tokenize, shared, rules), _TOKENIZED_SCHEMA)
        .withColumn("row", F.monotonically_increasing_id())
    )
    doc_window = Window.partitionBy("doc_id", F.when(F.isnull("doc_id"), F.col("row")))
    copy_index = F.row_number().over(doc_window.orderBy("curve_key", "row")) - 1
    sort_cols = ["copy", "curve_key", "doc_id", "row"]
    keys = tokenized.drop("tokens").withColumn("copy", copy_index)
    offsets = add_running_total(keys, [], sort_cols, "doc_tokens", "place").select(
        "row", "copy", "place"
    )
    return tokenized.join(offsets, "row").mapInArrow(
        partial(_cut, rules.sequence_length), _PIECE_SCHEMA
    )


def assemble_sequences(pieces: DataFrame, rules: PackingRules) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``.

    Each row has ``n_tokens``, the pieces' ``doc_ids`` and ``offsets``, and the token ``ids``. The
    ids are padded to the full sequence length unless the token count is a power of two.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    pad_length = F.when(
        F.bit_count("n_tokens") > 1, rules.sequence_length - F.col("n_tokens")
    )
    pad_hex = np.array(rules.pad_id, _TOKEN_ID_DTYPE).tobytes().hex()
    padding = F.unhex(F.repeat(F.lit(pad_hex), pad_length.otherwise(0).cast("int")))
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
        F.concat(ids, padding).alias("ids"),
    )


def _tokenize(
    shared: Broadcast, rules: PackingRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcast values across tasks, so storing the encoder here keeps its cache warm.
    if "encoder" not in shared.value:
        shared.value["encoder"] = TextEncoder(shared.value["definition"])
    compress = zstandard.ZstdCompressor(level=1).compress
    eos = np.array([rules.end_id], _TOKEN_ID_DTYPE)
    for batch in slice_batches(batches, limit=_SLICE_BYTES):
        ids = shared.value["encoder"].encode(batch["text"])
        ids_with_eos = [
            np.concatenate([tokens, eos])
            for tokens in ids.to_numpy(zero_copy_only=False)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "doc_tokens": [len(tokens) for tokens in ids_with_eos],
                "curve_key": compute_curve_keys(ids, rules.seed),
                "tokens": [
                    compress(_transpose_bytes(tokens, len(tokens)))
                    for tokens in ids_with_eos
                ],
            }
        )


def _cut(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in slice_batches(batches, "tokens"):
        doc_starts = batch["place"].to_numpy()
        doc_sizes = batch["doc_tokens"].to_numpy()
        n_pieces = (doc_starts + doc_sizes - 1) // length - doc_starts // length + 1
        rows, sequence_ids = np.repeat(np.arange(len(batch)), n_pieces), concat_ranges(
            doc_starts // length, n_pieces
        )
        piece_starts = np.maximum(doc_starts[rows], sequence_ids * length)
        piece_lengths = (
            np.minimum((doc_starts + doc_sizes)[rows], (sequence_ids + 1) * length)
            - piece_starts
        )

        ids = b"".join(
            _transpose_bytes(decompress(t), _TOKEN_ID_DTYPE.itemsize)
            for t in as_bytes(batch["tokens"])
        )
        byte_offsets = pa.py_buffer(
            lengths_to_offsets(piece_lengths * _TOKEN_ID_DTYPE.itemsize)
        )
        piece_tokens = pa.Array.from_buffers(
            pa.large_binary(), len(rows), [None, byte_offsets, pa.py_buffer(ids)]
        )
        yield pa.record_batch(
            {name: batch[name].take(rows) for name in ("doc_id", "copy", "doc_tokens")}
            | {
                "start": piece_starts - doc_starts[rows],
                "length": piece_lengths,
                "sequence_id": sequence_ids,
                "offset": piece_starts - sequence_ids * length,
                "ids": piece_tokens.cast(pa.binary()),
            }
        )


def _transpose_bytes(data: bytes | np.ndarray, n_rows: int) -> bytes:
    """Transpose a byte matrix. Token ids compress far better when grouped by byte position."""
    return np.frombuffer(data, np.uint8).reshape(n_rows, -1).T.tobytes()
