"""Assessment result queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import assessments
from rollbook.plans.models import open_models
from rollbook.runtime import materialize
from rollbook.settings import DEFAULTS, Settings


def assessment_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return assessment results with vendor-specific scores pivoted into standard columns."""
    return open_models(spark, data_dir, settings).assessment_scores


def objective_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return objective assessment (subtest) results with scores pivoted into columns."""
    models = open_models(spark, data_dir, settings)
    return assessments.pivot_objective_scores(
        models.staged("studentAssessments"),
        *models.pivot_rules("objective_assessment_scores")
    )


def assessment_subject(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve the subject of each assessment result and report the source of that value."""
    models = open_models(spark, data_dir, settings)
    return assessments.resolve_assessment_subject(
        models.staged("studentAssessments"),
        models.staged("assessments"),
        models.rules["student_assessment_subject"],
    )


def approx_score_percentiles(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90),
) -> DataFrame:
    """Compute approximate scale score percentiles (norms) across districts, per test and year."""
    scores = open_models(spark, data_dir, settings).assessment_scores
    return assessments.score_percentiles(scores, percentiles)


def assessment_growth(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each student's last score with that expected of peers with the same first score."""
    scores = open_models(spark, data_dir, settings).assessment_scores
    return assessments.add_expected_scores(
        materialize(assessments.first_and_last_scores(scores))
    )
