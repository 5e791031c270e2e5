"""Reporting subgroups and outcome metrics aggregated by subgroup."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.grain import SCHOOL_KEY, SCOPE_KEY, STUDENT_KEY
from rollbook.operators.attendance import attendance_rate
from rollbook.operators.relational import join_lookup, group_window

ALL_STUDENTS = "all_students"
SUBGROUP_CATEGORIES = ("gender", "grade_level", "race_ethnicity", "lep_code")
SUBGROUP_KEY = ["subgroup_category", "subgroup_value"]


def unpivot_subgroups(
    df: DataFrame, categories: Sequence[str] = SUBGROUP_CATEGORIES
) -> DataFrame:
    """Unpivot each row into one per category plus an all-students row. Null values are kept."""
    id_columns = [column for column in df.columns if column not in categories]
    with_all_students = df.withColumns(
        {ALL_STUDENTS: F.lit(ALL_STUDENTS)}
        | {c: F.col(c).cast("string") for c in categories}
    )
    return with_all_students.unpivot(
        id_columns, [ALL_STUDENTS, *categories], *SUBGROUP_KEY
    )


def label_subgroups(
    subgroups: DataFrame, categories: DataFrame, values: DataFrame
) -> DataFrame:
    """Add display names for category and value, falling back to the raw text."""
    labelled = join_lookup(
        join_lookup(subgroups, categories, SUBGROUP_KEY[:1]), values, SUBGROUP_KEY
    )
    return labelled.selectExpr(
        *subgroups.columns,
        "coalesce(subgroup_category_display_name, subgroup_category) AS category_display_name",
        "coalesce(subgroup_value_display_name, subgroup_value) AS value_display_name",
    )


def aggregate_by_subgroup(
    df: DataFrame, group_columns: Sequence[str], *measures: Column
) -> DataFrame:
    """Aggregate for all students and for every subgroup in one pass and one shuffle."""
    return unpivot_subgroups(df).groupBy(*group_columns, *SUBGROUP_KEY).agg(*measures)


def compute_attendance_by_subgroup(totals: DataFrame, students: DataFrame) -> DataFrame:
    """Aggregate ``add_yearly_totals`` output per school and subgroup, weighted by days enrolled."""
    days_enrolled = F.sum("days_enrolled")
    absent_hundredths = F.sum("hundredths")
    return aggregate_by_subgroup(
        totals.join(students.select(*STUDENT_KEY, *SUBGROUP_CATEGORIES), STUDENT_KEY),
        SCHOOL_KEY,
        F.count("*").alias("students"),
        F.count_if("is_chronic").alias("chronic_students"),
        days_enrolled.alias("days_enrolled"),
        (absent_hundredths / 100).alias("days_absent"),
        attendance_rate(days_enrolled, absent_hundredths).alias("attendance_rate"),
    )


def compute_suspension_disparity(students: DataFrame, actions: DataFrame) -> DataFrame:
    """Compare each subgroup's out-of-school suspension rate with the scope's other students."""
    suspended = actions.where("is_oss").select(*STUDENT_KEY, "is_oss").distinct()
    subgroup_counts = aggregate_by_subgroup(
        students.select(*STUDENT_KEY, *SUBGROUP_CATEGORIES).join(
            suspended, STUDENT_KEY, "left"
        ),
        SCOPE_KEY,
        F.count("*").alias("students"),
        F.count("is_oss").alias("suspended_students"),
    )

    def sum_other_subgroups(column: str) -> Column:
        return F.sum(column).over(
            group_window([*SCOPE_KEY, "subgroup_category"])
        ) - F.col(column)

    others_rate = F.try_divide(
        sum_other_subgroups("suspended_students"), sum_other_subgroups("students")
    )
    return subgroup_counts.withColumns(
        {
            "suspension_rate": F.expr("suspended_students / students"),
            "others_rate": others_rate,
        }
    ).withColumn("risk_ratio", F.try_divide("suspension_rate", "others_rate"))
