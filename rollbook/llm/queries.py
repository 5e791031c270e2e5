"""Predefined queries that run the operators with default settings on a directory of Parquet tables.

The tables are ``documents``, ``labels`` and ``embeddings``. Texts and token ids are returned as
digests to keep results small and easy to compare across runs.
"""

import hashlib
import os
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.chat import parse_transcripts
from rollbook.llm.embedding_dedup import find_near_duplicate_vectors
from rollbook.llm.frames import read_table
from rollbook.llm.jaccard import find_near_duplicate_groups
from rollbook.llm.line_dedup import drop_duplicate_lines
from rollbook.llm.mixing import MixRules, plan_mix, cyclic_weights
from rollbook.llm.packing import PackingRules, pack_documents
from rollbook.llm.quality import evaluate_quality
from rollbook.llm.substring_dedup import remove_repeated_spans
from rollbook.llm.toxicity import score_toxicity, train_toxicity
from rollbook.llm.words import text_or_empty, word_list

DEFAULT_MIX_RULES = MixRules(cyclic_weights(5, 2, 1))
DEFAULT_TOKENIZER = "word_bpe_49k.json"

_NUM_FOLDS = 5
_CHAT_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long"
)


def default_packing_rules(tokenizer_dir: str | None = None) -> PackingRules:
    """Return rules using the default tokenizer in ``tokenizer_dir`` or the local TOKENIZER_DIR."""
    base_uri = tokenizer_dir or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return PackingRules(f"{base_uri}/{DEFAULT_TOKENIZER}")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word metrics, compression ratios and quality filter result."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    evaluated = evaluate_quality(docs).drop("text")
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_cols += ["base_failed", "kept"]
    return evaluated.select(*leading_cols, *evaluated.drop(*leading_cols).columns)


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents; return line counts and a digest of each remaining text."""
    deduped = drop_duplicate_lines(read_table(spark, data_dir, "documents"))
    digest = F.sha2(text_or_empty(), 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_lines", "n_dropped", digest)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans seen in earlier documents; return word counts and digests of the words kept."""
    deduped = remove_repeated_spans(read_table(spark, data_dir, "documents"))
    return deduped.select("doc_id", "n_removed", word_list().alias("kept")).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate group."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its group, and whether it is kept."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with 20% of the labels held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % _NUM_FOLDS == 0
    model = train_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        "n_clauses",
        "strength",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, source size and target, and number of words sampled."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), DEFAULT_MIX_RULES)
    copy_counts = plan.picks.groupBy("doc_id").count()
    sampled_words = (F.col("size") * F.zeroifnull("count")).alias("taken")
    return (
        plan.sizes.join(copy_counts, "doc_id", "left")
        .join(F.broadcast(plan.targets), F.expr("sources[0] <=> source"))
        .select("doc_id", "size", "source_size", "target", sampled_words, "source")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token checksum."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), default_packing_rules()
    )
    crc = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset"
    )


def transcript_digests(formatted: DataFrame) -> DataFrame:
    """Return counts and digests of the turns and loss texts parsed from each transcript.

    Single-part conversations are hashed without a shuffle. Spark can only hash a fully materialized
    value, so multi-part conversations are hashed incrementally in part order.
    """

    def format_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    parts = parse_transcripts(formatted).select(
        F.col("conv_id").cast("long"),
        "part",
        "n_parts",
        F.size("turns").alias("n_turns"),
        F.array_join(F.transform("turns", format_turn), "").alias("turns"),
        F.array_join("loss_texts", "").alias("loss"),
        F.length("transcript").alias("formatted_chars"),
    )
    parts = parts.withColumn("loss_chars", F.length("loss"))
    parts = parts.withColumns(
        {name: F.col(name).cast("binary") for name in ("turns", "loss")}
    )
    single_part = parts.where("n_parts = 1").select(
        "conv_id",
        "n_turns",
        F.sha2("turns", 256).alias("turns_sha256"),
        "loss_chars",
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
    multi_part = parts.where("n_parts > 1").repartition("conv_id")
    sorted_parts = multi_part.sortWithinPartitions("conv_id", "part")
    return single_part.unionByName(
        sorted_parts.mapInArrow(_digest_conversations, _CHAT_DIGEST_SCHEMA)
    )


def _digest_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    digests = (
        _digest_conversation(conv_id, group)
        for conv_id, group in groupby(parts, itemgetter("conv_id"))
    )
    return (pa.RecordBatch.from_pylist(list(rows)) for rows in batched(digests, 10_000))


def _digest_conversation(conv_id: int, parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns_hash.update(part["turns"])
        loss_hash.update(part["loss"])
        n_turns += part["n_turns"]
        loss_chars += part["loss_chars"]
        formatted_chars += part["formatted_chars"]
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
