"""Student enrollment queries."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import enrollment
from rollbook.plans.models import open_models
from rollbook.runtime import materialize
from rollbook.settings import DEFAULTS, Settings


def valid_enrollments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return valid enrollments, excluding those voided by their withdraw code."""
    return open_models(spark, data_dir, settings).valid_enrollments


def enrollment_census(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count students per school and grade level on the census date, in grade order."""
    models = open_models(spark, data_dir, settings)
    return enrollment.enrollment_census(
        models.valid_enrollments,
        models.rules["grade_levels"],
        settings.school_year.count_date(),
    )


def enrollment_overlaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find students with overlapping enrollments, which would inflate membership counts."""
    enrollments = materialize(open_models(spark, data_dir, settings).valid_enrollments)
    return enrollment.find_enrollment_overlaps(enrollments)


def school_mobility(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the students at each school who entered late, exited early or stayed enrolled."""
    models = open_models(spark, data_dir, settings)
    return enrollment.school_mobility(models.valid_enrollments, models.school_days)


def year_to_year_progression(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each student as promoted, retained or no longer enrolled in the next school year."""
    models = open_models(spark, data_dir, settings)
    return enrollment.year_to_year_progression(
        materialize(models.valid_enrollments), models.rules["grade_levels"]
    )
