"""Student profiles, reporting groups and free-form indicators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.descriptors import code_of, distinct_codes
from rollbook.grain import STUDENT_KEY
from rollbook.operators.crosswalks import ListPivot, PivotColumns, pivot_lists
from rollbook.operators.enrollment import get_latest_enrollment
from rollbook.operators.records import RECORD_VERSION_ORDER
from rollbook.operators.relational import deduplicate_by_max
from rollbook.settings import RaceLabels

_DEMOGRAPHIC_COLUMNS = ["gender", "lep_code", "race_ethnicity"]


def build_student_profiles(associations: DataFrame, labels: RaceLabels) -> DataFrame:
    """Return each student's latest demographic record across all organizations.

    Adds ``gender``, ``lep_code``, ``race_count`` and one ``race_ethnicity`` group. Hispanic or
    Latino takes precedence, then multiple races, then the single race.
    """
    latest = deduplicate_by_max(associations, STUDENT_KEY, RECORD_VERSION_ORDER)
    race_count = F.size("races")
    race_ethnicity = (
        F.when(F.col("is_hispanic"), labels.hispanic)
        .when(race_count > 1, labels.multiple)
        .when(race_count == 1, F.get("races", 0))
        .otherwise(labels.unknown)
    )
    return latest.withColumn("races", distinct_codes("races")).withColumns(
        {
            "gender": code_of("sex_descriptor"),
            "lep_code": code_of("lep_descriptor"),
            "race_count": race_count,
            "race_ethnicity": race_ethnicity,
        }
    )


def build_indicator_pivot(rules: DataFrame, columns: PivotColumns = None) -> ListPivot:
    """Define a pivot from a profile's name-value ``indicators`` to renamed, typed columns."""
    return ListPivot(
        elements="indicators",
        key=lambda entry: [entry["indicator_name"]],
        value=lambda entry: entry["indicator"],
        rules=rules,
        rule_key=["original_indicator_name"],
        target=F.col("dim_stu_name"),
        target_type=F.col("type"),
        columns=columns,
    )


def build_student_dimension(
    students: DataFrame,
    profiles: DataFrame,
    enrollments: DataFrame,
    labels: RaceLabels,
    *pivots: ListPivot,
) -> DataFrame:
    """Build one row per student with name, demographics, pivoted lists and latest enrollment.

    Every join input has at most one row per student, so none of the joins can be skewed.
    """
    profile_columns = [*STUDENT_KEY, *_DEMOGRAPHIC_COLUMNS]
    attributes = (
        pivot_lists(profiles, profile_columns, *pivots)
        if pivots
        else profiles.select(*profile_columns)
    )
    profile_defaults = {"race_ethnicity": labels.unknown} | {
        name: False
        for pivot in pivots
        for name, column_type in pivot.output_columns.items()
        if column_type == "flag"
    }
    latest_enrollments = get_latest_enrollment(enrollments).select(
        *STUDENT_KEY, "school_id", "grade_level"
    )
    return (
        students.select(*STUDENT_KEY, "first_name", "last_name", "birth_date")
        .join(attributes, STUDENT_KEY, "left")
        .join(latest_enrollments, STUDENT_KEY, "left")
        .fillna(profile_defaults)
    )
