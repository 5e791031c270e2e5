"""Grade, credit and graduation queries."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import grades
from rollbook.plans.models import open_models
from rollbook.settings import DEFAULTS, Settings


def grade_points(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return letter grades with their grade points, GPA exclusion flag, D/F flag and sort order."""
    return open_models(spark, data_dir, settings).grade_points


def gpa_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each student's unweighted GPA and grade counts for the year."""
    return grades.gpa_summary(open_models(spark, data_dir, settings).graded)


def cumulative_record(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each student's per-term and cumulative credits and GPA across school years."""
    models = open_models(spark, data_dir, settings)
    return grades.cumulative_credits_and_gpa(
        models.keyed("courseTranscripts"), models.letter_scale
    )


def graduation_progress(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each student's earned credits with their graduation plan, overall and by subject."""
    models = open_models(spark, data_dir, settings)
    return grades.graduation_progress(
        models.enrollments_with_plan,
        models.staged("graduationPlans"),
        models.staged("courseTranscripts"),
        models.staged("courses"),
    )


def course_failure_ranking(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    top: int = 3,
    min_grades: int = 10,
) -> DataFrame:
    """Return each school's top courses ranked by share of D and F grades."""
    models = open_models(spark, data_dir, settings)
    return grades.course_failure_ranking(
        models.graded, models.section_courses, top, min_grades
    )
