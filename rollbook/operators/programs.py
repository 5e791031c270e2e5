"""Program participation flags: active on the check date, during the school year, or ever."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.dates import SchoolYear, range_contains
from rollbook.grain import STUDENT_KEY, CROSS_YEAR_STUDENT_KEY
from rollbook.operators.relational import join_lookup
from rollbook.settings import MembershipRule


def union_programs(
    spells: DataFrame, families: Mapping[str, str], year: SchoolYear
) -> DataFrame:
    """Return spells whose resource ``name`` is in ``families``, with active and annual flags."""
    family = F.lit(None).cast("string")
    for label, resource in families.items():
        family = F.when(F.col("name") == resource, label).otherwise(family)
    return spells.where(F.col("name").isin(list(families.values()))).select(
        *STUDENT_KEY,
        family.alias("program_family"),
        "program_name",
        "begin_date",
        "end_date",
        range_contains("begin_date", "end_date", year.check_date()).alias("is_active"),
        year.overlaps("begin_date", "end_date").alias("is_annual"),
    )


def add_membership_flags(
    students: DataFrame,
    spells: DataFrame,
    rules: Mapping[str, MembershipRule],
    year: SchoolYear,
) -> DataFrame:
    """Add ``<name>_active`` and ``<name>_annual`` for each rule, false if no spell matches."""
    flags = {}
    for name, rule in rules.items():
        begin_column = rule.begin_column
        end_column = rule.end_column
        is_included = ~F.col("program_name").isin(list(rule.excluded_programs or ()))
        flags[f"{name}_active"] = is_included & range_contains(
            begin_column, end_column, year.check_date()
        )
        flags[f"{name}_annual"] = is_included & year.overlaps(begin_column, end_column)
    return _add_spell_flags(students, spells, flags)


def add_active_programs(
    students: DataFrame,
    spells: DataFrame,
    rules: DataFrame,
    indicators: Sequence[str],
    year: SchoolYear,
) -> DataFrame:
    """Add ``is_<indicator>_active`` per indicator, matching ``is_active`` in ``program_flags``."""
    if not indicators:
        return students
    rules = rules.where("is_active")
    is_active = range_contains("begin_date", "end_date", year.check_date())
    predicates = {
        f"is_{name}_active": F.col("indicator_name") == name for name in indicators
    }
    flagged = _add_spell_flags(
        students,
        join_lookup(spells, rules, ["program_name"], "inner"),
        {column: is_active & predicate for column, predicate in predicates.items()},
    )
    return flagged.withColumns(
        {
            column: F.when(rules.agg(F.bool_or(predicate)).scalar(), F.col(column))
            for column, predicate in predicates.items()
        }
    )


def _add_spell_flags(
    students: DataFrame, spells: DataFrame, flags: Mapping[str, Column]
) -> DataFrame:
    student_flags = spells.groupBy(*STUDENT_KEY).agg(
        *(F.bool_or(condition).alias(name) for name, condition in flags.items())
    )
    return students.join(student_flags, STUDENT_KEY, "left").fillna(False, list(flags))


def program_flags(
    students: DataFrame, spells: DataFrame, rules: DataFrame, year: SchoolYear
) -> DataFrame:
    """Compute the active, annual and ever flags for each student and indicator in ``rules``.

    A flag is null if none of the indicator's rules enable it. ``is_ever`` includes the tenant's
    earlier years, so spells are aggregated across years into one row per student and indicator.
    """
    api_year = F.col("api_year")
    is_active = F.col("is_active") & range_contains(
        "begin_date", "end_date", year.check_date()
    )
    is_annual = F.col("is_annual") & year.overlaps("begin_date", "end_date")
    first_effective_year = F.greatest(
        api_year, year.first_year_checked_from("begin_date")
    )
    keys = [*CROSS_YEAR_STUDENT_KEY, "indicator_name"]
    history = (
        join_lookup(spells, rules, ["program_name"], "inner")
        .groupBy(*keys)
        .agg(
            F.collect_set(F.when(is_active, api_year)).alias("active_years"),
            F.collect_set(F.when(is_annual, api_year)).alias("annual_years"),
            F.min(F.when(F.col("is_ever"), first_effective_year)).alias("ever_from"),
        )
    )
    flag_conditions = {
        "is_active": F.array_contains("active_years", api_year),
        "is_annual": F.array_contains("annual_years", api_year),
        "is_ever": F.col("ever_from") <= api_year,
    }
    indicators = (
        rules.where("indicator_name IS NOT NULL")
        .groupBy("indicator_name")
        .agg(*(F.bool_or(flag).alias(flag) for flag in flag_conditions))
        .agg(F.collect_list(F.struct("indicator_name", *flag_conditions)))
    )
    return (
        students.select(*STUDENT_KEY, indicators.scalar().alias("indicators"))
        .select(*STUDENT_KEY, F.inline("indicators"))
        .join(history, keys, "left")
        .select(
            *STUDENT_KEY,
            "indicator_name",
            *(
                F.when(F.col(flag), F.coalesce(condition, F.lit(False))).alias(flag)
                for flag, condition in flag_conditions.items()
            ),
        )
    )
