"""Discipline incident and action queries."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import discipline, subgroups
from rollbook.plans.models import open_models
from rollbook.settings import DEFAULTS, Settings


def classify_participants(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each student in an incident as an offender or non-offender based on their roles."""
    models = open_models(spark, data_dir, settings)
    return discipline.classify_participants(
        models.staged("studentDisciplineIncidentAssociations"),
        models.staged("disciplineIncidents"),
        settings.non_offender_roles,
    )


def classify_actions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return discipline actions with their severity and suspension, expulsion and minor flags."""
    return open_models(spark, data_dir, settings).classify_actions


def most_severe(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the most severe action and most severe behavior per student and incident."""
    models = open_models(spark, data_dir, settings)
    return discipline.get_most_severe(
        models.classify_actions,
        models.staged("studentDisciplineIncidentAssociations"),
        models.rules["discipline_behaviors"],
    )


def discipline_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count incidents, suspensions, expulsions and minor actions per student and school."""
    return discipline.discipline_summary(
        open_models(spark, data_dir, settings).classify_actions
    )


def suspension_disparity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each subgroup's suspension rate with that of the district's other students."""
    models = open_models(spark, data_dir, settings)
    return subgroups.compute_suspension_disparity(
        models.described_students(), models.classify_actions
    )
