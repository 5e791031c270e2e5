"""DataFrame helpers shared by several operators."""

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.arrays import SLICE_BYTES, slices
from rollbook.llm.words import text_or_empty
from rollbook.operators.graphs import connected_components
from rollbook.operators.relational import join_lookup
from rollbook.runtime import materialize
from rollbook.sources.location import Location

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    return spark.read.parquet((Location(spark, directory) / f"{name}.parquet").literal)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    By default a batch of documents can reach 64 MiB. Each task holds several off-heap copies of
    it, which is enough to push an executor over its memory limit.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 2 * SLICE_BYTES)


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory and let Spark clean up its shuffle files.

    Downstream stages never need those files. Without cleanup they would remain until garbage
    collection, so a job with many stages would keep all of its shuffle data on disk at once.
    """
    limit_arrow_batches(df.sparkSession)
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null ids and replacing null text with an empty string."""
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.where("doc_id IS NOT NULL")


def map_text_batches(
    batch_fn: Callable[[pa.Array], pa.RecordBatch], schema: str
) -> Column:
    """Apply ``batch_fn`` to slices of the text column and return its results as a struct column."""
    limit_arrow_batches(SparkSession.active())

    @F.arrow_udf(schema)
    def apply_batch_fn(texts: pa.Array) -> pa.Array:
        return pa.concat_batches(
            [batch_fn(texts[row_slice]) for row_slice in slices(texts)]
        ).to_struct_array()

    return apply_batch_fn(text_or_empty())


def join_doc_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``results`` on ``doc_id`` and add the columns returned by ``build_columns``.

    ``build_columns`` receives the document's result row as a struct, which is null if unmatched.
    """
    temp_name = f"finding_{uuid.uuid4().hex}"
    result_col = F.col(temp_name)
    # Force a sort-merge join: Spark underestimates the size of array columns and might broadcast.
    result_structs = results.select(F.struct("*").alias(temp_name)).hint("merge")
    joined = docs.join(result_structs, F.col("doc_id") == result_col["doc_id"], "left")
    return joined.withColumns(build_columns(result_col)).drop(temp_name)


def label_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` with its component's minimum (``label``) and size (``nodes``)."""
    assignments = connected_components(edges)
    component_stats = assignments.groupBy("component").agg(
        F.min("node").alias("label"), F.count("*").alias("nodes")
    )
    return join_lookup(assignments, component_stats, ["component"], "inner").drop(
        "component"
    )
