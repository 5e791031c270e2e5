"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.frames import read_table, checkpoint_and_release
from rollbook.llm.jaccard import drop_near_duplicates
from rollbook.llm.line_dedup import drop_duplicate_lines
from rollbook.llm.mixing import mix_documents
from rollbook.llm.packing import pack_documents
from rollbook.llm.quality import drop_low_quality
from rollbook.llm.queries import DEFAULT_MIX_RULES, default_packing_rules


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive or incompressible."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines duplicated across documents and recompute ``n_chars``. No rows are dropped."""
    nested_df = docs.select("doc_id", "text", F.struct("*").alias("row"))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("text").cast("long"))
    return drop_duplicate_lines(nested_df).select(row.alias("row")).select("row.*")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each row appears zero to three times."""
    return mix_documents(docs, DEFAULT_MIX_RULES)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and split them into training sequence segments, each with a checksum."""
    return pack_documents(docs, default_packing_rules()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back, so
    losing an executor recomputes at most the current stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_and_release(stage(spark, docs, sf_dir))
    return docs
