"""Early warning queries for identifying at-risk students."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import risk
from rollbook.plans import learn
from rollbook.plans.models import open_models
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources.dataset import Warehouse


def early_warning(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    min_dorf_grades: int = 2,
) -> DataFrame:
    """Compute attendance, behavior and course grade warning flags for each enrolled student."""
    models = open_models(spark, data_dir, settings)
    return risk.compute_early_warning_flags(
        models.valid_enrollments,
        models.chronic_absence,
        models.classify_actions,
        models.graded,
        min_dorf_grades,
    )


def predict_chronic_absence(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    root: str | None = None,
) -> DataFrame:
    """Predict each student's chronic absence risk for the latest year after 30 school days."""
    models = open_models(spark, data_dir, settings)
    return learn.predict_latest_year(Warehouse.at(spark, root), models)


def attendance_profiles(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    root: str | None = None,
    clusters: int = 4,
) -> DataFrame:
    """Cluster students by their absence pattern over time: steady, rising or seasonal."""
    models = open_models(spark, data_dir, settings)
    return learn.build_attendance_clusters(Warehouse.at(spark, root), models, clusters)
