"""Compare stored models before and after a run, or between two environments."""

from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.grain import SCOPE_KEY, STUDENT_SCHOOL_KEY
from rollbook.operators.relational import union_all
from rollbook.plans.catalog import MODELS
from rollbook.sources.dataset import Warehouse
from rollbook.sources.table import Table

# Model name -> student measures that depend on the letter grade scale or the attendance bands.
RULE_DEPENDENT_MEASURES = {
    "gpa_summary": ("gpa", "dorf_count"),
    "chronic_absence": ("level_numeric",),
}

_TOLERANCE = 1e-9


def count_stored_changes(before: Table, after: Table, key: Sequence[str]) -> DataFrame:
    """Run ``count_changes`` on two versions of a built model, stored as one folder per scope.

    Folders are immutable, so those shared by both versions are counted once and not compared.
    """
    old_version = before.required_version()
    new_version = after.required_version()
    shared_folders = set(old_version.folders) & set(new_version.folders)
    rewritten_df = count_changes(
        before.read_version(
            replace(
                old_version, folders=sorted(set(old_version.folders) - shared_folders)
            )
        ),
        after.read_version(
            replace(
                new_version, folders=sorted(set(new_version.folders) - shared_folders)
            )
        ),
        key,
    )
    counts_df = (
        after.read_version(replace(new_version, folders=sorted(shared_folders)))
        .groupBy(*SCOPE_KEY)
        .count()
    )
    unchanged_df = counts_df.selectExpr(
        *SCOPE_KEY,
        "count AS rows_before",
        "count AS rows_after",
        "0L AS rows_added",
        "0L AS rows_removed",
        "0L AS rows_changed",
    )
    return rewritten_df.unionByName(unchanged_df)


def count_changes(
    before_df: DataFrame, after_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return before, after, added, removed and changed row counts per scope, joining on ``key``.

    The key must be unique and non-null, as it is in built models. If its last column is a date,
    days are packed into 64-bit masks, so a daily table shuffles only a few rows per student.
    """
    value_types = {name: dtype for name, dtype in after_df.dtypes if name not in key}

    def merge_day_masks(states: Column) -> Column:
        return F.aggregate(
            states, F.lit(0).cast("bigint"), lambda acc, x: acc.bitwiseOR(x["days"])
        )

    def count_days(day_mask: Column) -> Column:
        return F.zeroifnull(F.bit_count(day_mask))

    def count_changed(old_state: Column) -> Column:
        def differs(new_state: Column) -> Column:
            pairs = (
                (old_state["row"][name], new_state["row"][name], dtype)
                for name, dtype in value_types.items()
            )
            return reduce(
                lambda acc, pair: acc | _values_differ(*pair), pairs, F.lit(False)
            )

        return count_days(
            old_state["days"].bitwiseAND(merge_day_masks(F.filter("new", differs)))
        )

    old_df = _aggregate_row_states(before_df, key, value_types, "old")
    new_df = _aggregate_row_states(after_df, key, value_types, "new")
    old_mask = merge_day_masks(F.col("old"))
    new_mask = merge_day_masks(F.col("new"))
    return (
        old_df.join(new_df, old_df.columns[:-1], "full")
        .groupBy(*SCOPE_KEY)
        .agg(
            F.sum(count_days(old_mask)).alias("rows_before"),
            F.sum(count_days(new_mask)).alias("rows_after"),
            F.sum(count_days(old_mask.bitwiseAND(new_mask))).alias("matched"),
            F.sum(
                F.aggregate("old", F.lit(0), lambda acc, x: acc + count_changed(x))
            ).alias("changed"),
        )
        .selectExpr(
            *SCOPE_KEY,
            "rows_before",
            "rows_after",
            "rows_after - matched AS rows_added",
            "rows_before - matched AS rows_removed",
            "coalesce(changed, 0) AS rows_changed",
        )
    )


def _aggregate_row_states(
    df: DataFrame, key: Sequence[str], value_columns: Iterable[str], alias: str
) -> DataFrame:
    """Collect each distinct ``row`` of values with its ``days`` bitmask, per key or 64-day bucket."""
    row_struct = F.struct(*value_columns).alias("row")
    if dict(df.dtypes)[key[-1]] != "date":
        return df.select(
            *key, F.array(F.struct(row_struct, F.expr("1L AS days"))).alias(alias)
        )
    epoch_day = f"unix_date(`{key[-1]}`)"
    return (
        df.groupBy(
            *key[:-1], F.expr(f"shiftright({epoch_day}, 6) AS _period"), *value_columns
        )
        .agg(F.expr(f"bit_or(shiftleft(1L, zeroifnull({epoch_day}))) AS _days"))
        .groupBy(*key[:-1], "_period")
        .agg(
            F.collect_list(F.struct(row_struct, F.col("_days").alias("days"))).alias(
                alias
            )
        )
    )


def compute_rule_impact(production: Warehouse, candidate: Warehouse) -> DataFrame:
    """Return each student's ``RULE_DEPENDENT_MEASURES`` that differ between the two environments."""

    def read_measures(warehouse: Warehouse, name: str, value_column: str) -> DataFrame:
        df = warehouse.table(MODELS[name].layer, name).read()
        measures = [
            F.col(m).cast("double").alias(m) for m in RULE_DEPENDENT_MEASURES[name]
        ]
        return df.unpivot(MODELS[name].key, measures, "measure", value_column)

    joined_df = union_all(
        read_measures(production, name, "production_value").join(
            read_measures(candidate, name, "candidate_value"),
            [*MODELS[name].key, "measure"],
            "full",
        )
        for name in RULE_DEPENDENT_MEASURES
    )
    values = (F.col("production_value"), F.col("candidate_value"))
    return joined_df.where(_values_differ(*values, "double")).select(
        *STUDENT_SCHOOL_KEY, "measure", *values
    )


def _values_differ(left: Column, right: Column, dtype: str) -> Column:
    not_equal = ~left.eqNullSafe(right)
    return (
        F.coalesce(F.abs(left - right) > _TOLERANCE, not_equal)
        if dtype == "double"
        else not_equal
    )
