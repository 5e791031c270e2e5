"""School enrollments: validation, census counts, overlaps, mobility and grade progression."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.dates import range_contains
from rollbook.functions.descriptors import code_of
from rollbook.grain import (
    SCHOOL_KEY,
    SCOPE_KEY,
    STUDENT_KEY,
    CROSS_YEAR_STUDENT_KEY,
    STUDENT_SCHOOL_KEY,
)
from rollbook.operators.relational import deduplicate_by_max, join_lookup, group_window

ENROLLMENT_KEY = [*STUDENT_SCHOOL_KEY, "entry_date"]
_ENROLLMENT_ORDER = ["entry_date", "school_id"]


def valid_enrollments(
    enrollments_df: DataFrame, excluded_codes: Sequence[str]
) -> DataFrame:
    """Drop enrollments whose withdraw code is in ``excluded_codes``. Null codes are kept."""
    parsed_df = enrollments_df.select(
        *ENROLLMENT_KEY,
        "exit_date",
        code_of("exit_descriptor").alias("withdraw_code"),
        code_of("grade_descriptor").alias("grade_level"),
        "plan_name",
    )
    return parsed_df.where(
        F.isnull("withdraw_code") | ~F.col("withdraw_code").isin(*excluded_codes)
    )


def get_latest_enrollment(enrollments_df: DataFrame) -> DataFrame:
    """Return each student's latest enrollment per year, breaking ties by highest school ID."""
    return deduplicate_by_max(enrollments_df, STUDENT_KEY, _ENROLLMENT_ORDER)


def add_grade_number(df: DataFrame, grade_levels_df: DataFrame) -> DataFrame:
    """Add the sortable ``grade_number`` for ``grade_level``, or null if it is unmapped."""
    grade_numbers_df = grade_levels_df.selectExpr(
        "grade_level", "grade_level_integer AS grade_number"
    )
    return join_lookup(df, grade_numbers_df, ["grade_level"])


def enrollment_census(
    enrollments_df: DataFrame, grade_levels_df: DataFrame, census_date: Column
) -> DataFrame:
    """Students enrolled on ``day`` per school and grade level, numbered in grade order."""
    counts_df = (
        enrollments_df.where(range_contains("entry_date", "exit_date", census_date))
        .groupBy(*SCHOOL_KEY, "grade_level")
        .agg(F.count_distinct("student_id").alias("students"))
    )
    grade_window = group_window(SCHOOL_KEY).orderBy(
        F.asc_nulls_last("grade_number"), F.asc_nulls_last("grade_level")
    )
    return add_grade_number(counts_df, grade_levels_df).select(
        *SCHOOL_KEY,
        F.row_number().over(grade_window).alias("sort_position"),
        "grade_level",
        "grade_number",
        "students",
    )


def find_enrollment_overlaps(enrollments_df: DataFrame) -> DataFrame:
    """Return the pairs of a student's enrollments that overlap by at least one day.

    Two enrollments overlap if and only if one starts within the other. Each enrollment is
    therefore exploded into the student's entry dates that it covers and equi-joined on them. This
    never generates non-overlapping pairs, and including the entry date in the join key limits
    skew from students with many enrollments.
    """
    intervals_df = enrollments_df.where("exit_date IS NULL OR exit_date >= entry_date")
    entry_dates_df = (
        intervals_df.groupBy(*STUDENT_KEY)
        .agg(
            F.collect_set("entry_date").alias("entry_dates"),
            F.count("*").alias("spells"),
        )
        .where("spells > 1")
    )
    covered_dates = F.filter(
        "entry_dates", lambda day: range_contains("entry_date", "exit_date", day)
    )
    exploded_df = join_lookup(
        intervals_df, entry_dates_df, STUDENT_KEY, "inner"
    ).select(
        *STUDENT_KEY,
        F.col("school_id").alias("first_school_id"),
        F.col("entry_date").alias("first_entry_date"),
        F.col("exit_date").alias("first_exit_date"),
        F.explode(covered_dates).alias("entry_date"),
    )
    return (
        exploded_df.join(intervals_df, [*STUDENT_KEY, "entry_date"])
        .where("first_entry_date < entry_date OR first_school_id < school_id")
        .withColumn("overlap_end", F.least("first_exit_date", "exit_date"))
        .selectExpr(
            *STUDENT_KEY,
            "first_school_id",
            "first_entry_date",
            "school_id AS second_school_id",
            "entry_date AS second_entry_date",
            "overlap_end",
            "datediff(overlap_end, entry_date) + 1 AS overlap_days",
        )
    )


def school_mobility(enrollments_df: DataFrame, school_days_df: DataFrame) -> DataFrame:
    """Compute late arrivals, early leavers and the stability rate for each school.

    Late arrivals enter after the first school day, and early leavers exit before the last. A
    student is stable if their enrollments together cover every school day. Enrollments entirely
    outside the school's calendar are ignored.
    """
    calendars_df = (
        school_days_df.where("is_school_day")
        .groupBy(*SCHOOL_KEY)
        .agg(F.sort_array(F.collect_list("calendar_date")).alias("days"))
        .selectExpr("*", "array_min(days) AS first_day", "array_max(days) AS last_day")
    )
    intervals_df = enrollments_df.groupBy(*STUDENT_SCHOOL_KEY).agg(
        F.collect_list(F.struct("entry_date", "exit_date")).alias("spells")
    )
    overlaps_calendar_sql = (
        "greatest(s.entry_date, first_day) <= least(s.exit_date, last_day)"
    )
    is_enrolled_sql = (
        "exists(spells, s -> day BETWEEN s.entry_date AND coalesce(s.exit_date, day))"
    )
    return (
        join_lookup(intervals_df, calendars_df, SCHOOL_KEY, "inner")
        .withColumn("spells", F.expr(f"filter(spells, s -> {overlaps_calendar_sql})"))
        .where("size(spells) > 0")
        .withColumn("enrolled", F.expr(f"transform(days, day -> {is_enrolled_sql})"))
        .groupBy(*SCHOOL_KEY)
        .agg(
            F.count("*").alias("students"),
            F.expr("count_if(NOT element_at(enrolled, 1)) AS late_arrivals"),
            F.expr("count_if(NOT element_at(enrolled, -1)) AS early_leavers"),
            F.expr("count_if(array_min(enrolled)) / count(*) AS stability_rate"),
        )
    )


def year_to_year_progression(
    enrollments_df: DataFrame, grade_levels_df: DataFrame
) -> DataFrame:
    """Compare each student's last grade level in a year with their first in the following year.

    A year is reported only once the tenant has enrollments for the following year. Otherwise,
    every student would appear to have left.
    """
    placement = F.struct(*_ENROLLMENT_ORDER, "grade_level", "grade_number")
    year_window = group_window(CROSS_YEAR_STUDENT_KEY).orderBy("api_year")
    is_enrolled_next_year = (
        F.lead("api_year").over(year_window) == F.col("api_year") + 1
    )
    student_years_df = (
        add_grade_number(enrollments_df, grade_levels_df)
        .groupBy(*STUDENT_KEY)
        .agg(F.min(placement).alias("first"), F.max(placement).alias("last"))
        .withColumn(
            "next", F.when(is_enrolled_next_year, F.lead("first").over(year_window))
        )
    )
    reportable_years_df = enrollments_df.selectExpr(
        "tenant_code", "api_year - 1 AS api_year"
    ).distinct()
    current_grade = F.col("last.grade_number")
    next_grade = F.col("next.grade_number")
    outcome = (
        F.when(F.isnull("next"), "left")
        .when(next_grade > current_grade, "promoted")
        .when(next_grade == current_grade, "retained")
        .when(next_grade < current_grade, "moved_down")
        .otherwise("unknown")
    )
    return join_lookup(
        student_years_df, reportable_years_df, SCOPE_KEY, "left_semi"
    ).select(
        *STUDENT_KEY,
        "last.school_id",
        "last.grade_level",
        F.col("next.school_id").alias("next_school_id"),
        F.col("next.grade_level").alias("next_grade_level"),
        outcome.alias("outcome"),
    )
