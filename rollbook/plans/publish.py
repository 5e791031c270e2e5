"""Publish a rebuilt table only if its keys are unique and non-null (write-audit-publish)."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.runtime import materialize
from rollbook.sources.table import Table


class KeyCheckResult(NamedTuple):
    """Counts of total rows, rows with a null key, and distinct duplicated keys."""

    rows: int
    null_keys: int
    repeated_keys: int

    @property
    def passed(self) -> bool:
        return self.null_keys == 0 and self.repeated_keys == 0


def check_keys(df: DataFrame, key: Sequence[str]) -> KeyCheckResult:
    """Count total rows, null keys and duplicate keys. A ``?`` suffix marks a nullable key column.

    Only hashes are shuffled; full keys are compared only where hashes collide. If the last key
    column is a date, each 64-day bucket shares a hash and tracks its days in a bitmask, so a daily
    table shuffles only a few rows per student.
    """
    has_null_key = _has_null_key(key)
    key = _get_key_columns(key)
    epoch_day = F.unix_date(key[-1]) if dict(df.dtypes).get(key[-1]) == "date" else None
    key_hash = (
        F.xxhash64(*key)
        if epoch_day is None
        else F.xxhash64(*key[:-1], F.shiftright(epoch_day, 6))
    )
    hashed_df = df.withColumns(
        {
            "_hash": F.when(~has_null_key, key_hash),
            "_day": F.lit(0) if epoch_day is None else epoch_day,
        }
    )
    hash_counts_df = hashed_df.groupBy("_hash").agg(
        F.count("*").alias("count"),
        F.expr("bit_count(bit_or(shiftleft(1L, _day))) AS apart"),
    )
    has_collision = "count > apart AND _hash IS NOT NULL"
    row_count, null_key_count, duplicate_count = hash_counts_df.selectExpr(
        "coalesce(sum(count), 0)",
        "coalesce(sum(count) FILTER (WHERE _hash IS NULL), 0)",
        f"count_if({has_collision})",
    ).first()
    if duplicate_count:
        collisions_df = hashed_df.join(
            materialize(hash_counts_df.where(has_collision)), "_hash", "left_semi"
        )
        duplicate_count = (
            collisions_df.groupBy(*key)
            .agg(F.count("*").alias("_n"))
            .where("_n > 1")
            .count()
        )
    return KeyCheckResult(row_count, null_key_count, duplicate_count)


def count_bad_keys(
    df: DataFrame, key: Sequence[str], check_result: KeyCheckResult
) -> int:
    """Count the distinct keys that are duplicated or have a null in a required column."""
    null_keys_df = (
        df.where(_has_null_key(key)).select(*_get_key_columns(key)).distinct()
    )
    return (
        null_keys_df.count() if check_result.null_keys else 0
    ) + check_result.repeated_keys


def _get_key_columns(key: Sequence[str]) -> list[str]:
    return [column.removesuffix("?") for column in key]


def _has_null_key(key: Sequence[str]) -> Column:
    required_columns = (column for column in key if not column.endswith("?"))
    return F.expr(
        " OR ".join(["false", *(f"`{column}` IS NULL" for column in required_columns)])
    )


def write_audit_publish(
    table: Table, candidate_df: DataFrame, key: Sequence[str]
) -> KeyCheckResult:
    """Write ``candidate_df`` as a draft version and publish it if the key check passes.

    The check runs on the written data. If it fails or the job is interrupted, the previous version
    stays live.
    """
    draft = table.write_draft(candidate_df)
    check_result = check_keys(table.read_version(draft), key)
    if check_result.passed:
        table.publish(draft)
    return check_result
