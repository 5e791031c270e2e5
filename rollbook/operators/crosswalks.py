"""Apply rule tables: crosswalk lookups, metric bands and pivots of coded arrays into columns."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.descriptors import code_of, extract_namespace
from rollbook.functions.values import VALUE_TYPES, safe_cast_sql
from rollbook.grain import SCOPE_KEY
from rollbook.operators.relational import join_lookup, union_all
from rollbook.settings import MetricBand

_MAX_PIVOT_COLUMNS = 1_000

# Column name -> value type or "flag". If None, the columns are inferred from the rules.
type PivotColumns = Mapping[str, str] | None


def apply_crosswalk(
    df: DataFrame, rules_df: DataFrame, on: Mapping[str, str]
) -> DataFrame:
    """Left join the matching rule's columns and add ``is_mapped``, preserving the row count.

    ``on`` maps columns of ``df`` to the join key columns of ``rules_df``. The join key must be
    unique in ``rules_df``.
    """
    lookup_df = rules_df.withColumnsRenamed(
        {rule_key: column for column, rule_key in on.items()}
    )
    mapped_df = join_lookup(
        df, lookup_df.withColumn("is_mapped", F.lit(True)), list(on)
    )
    return mapped_df.withColumn("is_mapped", F.isnotnull("is_mapped"))


def count_code_usage(
    df: DataFrame,
    descriptor: Column | str,
    rules_df: DataFrame,
    on: Mapping[str, str],
    default_namespace: str,
) -> DataFrame:
    """Count uses of each ``namespace`` and ``code`` per scope, and flag whether a rule maps it."""
    usage_df = (
        df.select(*SCOPE_KEY, descriptor)
        .toDF(*SCOPE_KEY, "descriptor")
        .where("descriptor IS NOT NULL")
        .groupBy(
            *SCOPE_KEY,
            extract_namespace("descriptor", default_namespace).alias("namespace"),
            code_of("descriptor").alias("code"),
        )
        .agg(F.count("*").alias("uses"))
    )
    return apply_crosswalk(usage_df, rules_df.select(*on.values()), on)


def add_metric_band(
    df: DataFrame, metric: str, bands: Sequence[MetricBand]
) -> DataFrame:
    """Add the level, label and color of the first band containing ``metric``, or nulls if none."""
    value = F.col(metric)
    conditions = [(value > band.lower) & (value <= band.upper) for band in bands]

    def get_band_attribute(name: str, sql_type: str) -> Column:
        cases = (
            F.when(condition, getattr(band, name))
            for condition, band in zip(conditions, bands)
        )
        return F.coalesce(*cases, F.lit(None).cast(sql_type))

    return df.withColumns(
        {
            "level_numeric": get_band_attribute("level", "int"),
            "level_label": get_band_attribute("label", "string"),
            "level_color": get_band_attribute("color", "string"),
        }
    )


@dataclass(frozen=True, eq=False)
class ListPivot:
    """Specification for pivoting the array column ``elements`` into columns using a rule table.

    Each element is matched to the rule whose ``rule_key`` equals the element's ``key``, and that
    rule's ``target`` names the output column. A ``flag`` column is true if any element maps to it.
    Any other column holds the maximum ``value`` that can be cast to its type.
    """

    elements: str
    key: Callable[[Column], Sequence[Column]]
    value: Callable[[Column], Column]
    rules: DataFrame
    rule_key: Sequence[str]
    target: Column
    target_type: Column
    columns: PivotColumns = None

    @cached_property
    def output_columns(self) -> Mapping[str, str]:
        """The configured columns, defaulting to all rule targets in sorted order."""
        if self.columns is not None:
            return self.columns
        targets = (
            self.rules.groupBy(self.target.alias("target"))
            .agg(F.max(self.target_type))
            .where("target IS NOT NULL")
            .take(_MAX_PIVOT_COLUMNS + 1)
        )
        if len(targets) > _MAX_PIVOT_COLUMNS:
            raise ValueError(
                f"rules for {self.elements} name over {_MAX_PIVOT_COLUMNS} columns"
            )
        supported_types = {"flag", *VALUE_TYPES}
        return {
            name: dtype if dtype in supported_types else "string"
            for name, dtype in sorted(targets)
        }

    def with_columns(self, names: Sequence[str]) -> "ListPivot":
        """Return a copy with exactly these output columns. Unknown columns default to string."""
        return replace(
            self, columns={n: self.output_columns.get(n, "string") for n in names}
        )


def pivot_lists(
    df: DataFrame, group_columns: Sequence[str], *pivots: ListPivot
) -> DataFrame:
    """Group by ``group_columns`` and compute the output columns of all ``pivots``.

    Uses a single explode, lookup join and aggregation regardless of the number of pivots.
    """
    entries = F.concat(*(_pivot_entries(pivot) for pivot in pivots))
    rules_df = union_all(
        pivot.rules.select(
            F.lit(pivot.elements).alias("_list"),
            F.array(*pivot.rule_key).alias("_key"),
            pivot.target.alias("_target"),
        )
        for pivot in pivots
    )
    agg_exprs = [
        _aggregate_pivot_column(pivot.elements, name, dtype).alias(name)
        for pivot in pivots
        for name, dtype in pivot.output_columns.items()
    ]
    if not agg_exprs:
        return df.select(*group_columns).distinct()
    mapped_df = join_lookup(
        df.select(*group_columns, F.inline_outer(entries)), rules_df, ["_list", "_key"]
    )
    return mapped_df.groupBy(*group_columns).agg(*agg_exprs)


def _pivot_entries(pivot: ListPivot) -> Column:
    return F.transform(
        pivot.elements,
        lambda element: F.struct(
            F.lit(pivot.elements).alias("_list"),
            F.array(*pivot.key(element)).alias("_key"),
            pivot.value(element).alias("_value"),
        ),
    )


def _aggregate_pivot_column(
    array_column: str, target_column: str, dtype: str
) -> Column:
    is_match = (F.col("_list") == array_column) & (F.col("_target") == target_column)
    if dtype == "flag":
        return F.count_if(is_match) > 0
    return F.max(F.when(is_match, F.expr(safe_cast_sql("_value", dtype))))


def characteristic_pivot(
    rules_df: DataFrame, columns: PivotColumns = None
) -> ListPivot:
    """Build a pivot of student or course ``characteristics`` into flag columns."""
    return ListPivot(
        elements="characteristics",
        key=lambda descriptor: [code_of(descriptor)],
        value=lambda _: F.lit(""),
        rules=rules_df,
        rule_key=["characteristic_descriptor"],
        target=F.col("indicator_name"),
        target_type=F.lit("flag"),
        columns=columns,
    )


def identifier_pivot(rules_df: DataFrame, columns: PivotColumns = None) -> ListPivot:
    """Build a pivot of person, school or course ``identifiers`` into one column per ID system."""
    return ListPivot(
        elements="identifiers",
        key=lambda entry: [code_of(entry["system_descriptor"])],
        value=lambda entry: entry["identifier"],
        rules=rules_df,
        rule_key=["id_system"],
        target=F.col("id_name"),
        target_type=F.lit("string"),
        columns=columns,
    )
