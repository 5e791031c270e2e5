"""General-purpose DataFrame operations that tolerate data skew."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.grain import RESOURCE
from rollbook.runtime import materialize


def group_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys``."""
    return Window.partitionBy(*order_keys_by_selectivity(keys))


def order_keys_by_selectivity(keys: Sequence[str]) -> list[str]:
    """Move ``RESOURCE`` keys last, as Spark sorts fastest with a high-cardinality first key."""
    return sorted(keys, key=lambda key: key in RESOURCE)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int, rank_column: str
) -> DataFrame:
    """Keep each group's first ``limit`` rows by SQL ``order_by``, with a 1-based ``rank_column``.

    Spark applies the limit in every map task before the shuffle, so a hot key shuffles at most
    ``limit`` rows per task.
    """
    window = f"PARTITION BY {_quote_columns(order_keys_by_selectivity(keys))} ORDER BY {order_by}"
    ranked = df.selectExpr("*", f"row_number() OVER ({window}) AS {rank_column}")
    return ranked.where(f"{rank_column} <= {limit:d}")


def deduplicate_by_max(
    df: DataFrame, keys: Sequence[str], order_columns: Sequence[str]
) -> DataFrame:
    """Keep the one row per group with the highest ``order_columns`` values. Nulls rank lowest.

    Unlike ``max_by`` over a struct, this lets Spark prune columns that are unused downstream, so
    they are never even extracted from the JSON.
    """
    order_by = ", ".join(f"`{column}` DESC" for column in order_columns)
    return top_n_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def _quote_columns(columns: Sequence[str]) -> str:
    return ", ".join(f"`{column}`" for column in columns)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key. Join key types must match.

    No broadcast is forced: Spark broadcasts ``lookup_df`` only if it is below the session's
    threshold. Otherwise, adaptive query execution splits skewed keys across tasks, but only if
    both sides come directly from a shuffle. Adding a hash to the join keys guarantees that shuffle
    even when ``lookup_df`` has just been grouped by ``on``.
    """
    key_hash = F.expr(f"xxhash64({_quote_columns(on)})")
    left = df.withColumn("_key_hash", key_hash)
    right = lookup_df.withColumn("_key_hash", key_hash)
    return left.join(right, ["_key_hash", *on], how).drop("_key_hash")


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_columns: Sequence[str],
    track_max: str | None = None,
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group and ``group_size``. Keys must be non-null.

    If ``track_max`` is set, also add ``earlier_max``, that column's maximum over preceding rows.

    A plain window would sort an entire group in one task. Instead, range partitioning splits the
    sorted rows into balanced blocks regardless of group size, and only per-block totals are
    accumulated. The blocks are materialized so that their rows and totals stay consistent.
    """
    blocks = materialize(
        df.repartitionByRange(*keys, *order_columns)
        .sortWithinPartitions(*keys, *order_columns)
        .selectExpr(
            "*",
            "spark_partition_id() AS _block",
            "monotonically_increasing_id() AS _row",
        )
    )
    block_keys = [*keys, "_block"]
    tracked_max = F.max(track_max or "_row")
    preceding_blocks = (
        group_window(keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        blocks.groupBy(*block_keys)
        .agg(
            F.count("*").alias("_rows"),
            F.min("_row").alias("_first"),
            tracked_max.alias("_max"),
        )
        .select(
            *block_keys,
            (
                F.zeroifnull(F.sum("_rows").over(preceding_blocks)) - F.col("_first")
            ).alias("_shift"),
            F.max("_max").over(preceding_blocks).alias("_max_before"),
            F.sum("_rows").over(group_window(keys)).alias("group_size"),
        )
    )
    new_columns = {"position": F.expr("_row + _shift + 1")}
    if track_max:
        preceding_rows = (
            group_window(block_keys)
            .orderBy("_row")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        new_columns["earlier_max"] = F.greatest(
            "_max_before", tracked_max.over(preceding_rows)
        )
    numbered = blocks.join(block_offsets, block_keys).withColumns(new_columns)
    return numbered.drop("_block", "_row", "_shift", "_max_before")


def add_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_columns: Sequence[str],
    value_column: str,
    total_column: str,
) -> DataFrame:
    """Add ``total_column``, the sum of ``value_column`` over the preceding rows of each group.

    Keys must be non-null, and ``order_columns`` must have no ties. As in ``add_row_numbers``, each
    task sums one balanced block of sorted rows, and only per-block sums are accumulated.
    """
    blocks = materialize(
        df.repartitionByRange(*keys, *order_columns).withColumn(
            "_block", F.spark_partition_id()
        )
    )
    block_keys = [*keys, "_block"]

    def sum_preceding(column: str, window: WindowSpec) -> Column:
        return F.zeroifnull(
            F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    block_offsets = (
        blocks.groupBy(*block_keys)
        .agg(F.sum(value_column).alias("_sum"))
        .select(
            *block_keys,
            sum_preceding("_sum", group_window(keys).orderBy("_block")).alias(
                "_carried"
            ),
        )
    )
    sum_in_block = sum_preceding(
        value_column, group_window(block_keys).orderBy(*order_columns)
    )
    with_totals = blocks.join(block_offsets, block_keys).withColumn(
        total_column, F.col("_carried") + sum_in_block
    )
    return with_totals.drop("_block", "_carried")


def prevent_pushdown(column: Column) -> Column:
    """Block predicate pushdown so that downstream filters do not recompute an expensive column."""
    return F.explode(F.array(column))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame of settings or job results without using Python workers."""
    rows_json = F.lit(json.dumps(list(rows), default=str))
    return spark.range(1, numPartitions=1).select(
        F.inline(
            F.from_json(rows_json, f"array<struct<{schema}>>", {"mode": "FAILFAST"})
        )
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1, numPartitions=1).select(*columns).where("false")
