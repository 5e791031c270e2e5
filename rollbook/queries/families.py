"""Parent, contact and household queries."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import crosswalks, families
from rollbook.plans.models import open_models
from rollbook.settings import DEFAULTS, Settings


def union_contacts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each student's contacts from the union of the parent and contact resources."""
    models = open_models(spark, data_dir, settings)
    return families.add_contact_names(models.family_links, models.adults)


def contact_points(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot each contact's email addresses and phone numbers into one column per type."""
    models = open_models(spark, data_dir, settings)
    return crosswalks.pivot_lists(
        models.adults,
        families.ADULT_KEY,
        families.email_pivot(*models.pivot_rules("parent_email_types")),
        families.phone_pivot(*models.pivot_rules("parent_phone_number_types")),
    )


def households(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each student to a household, so each family is counted and contacted only once."""
    return families.assign_households(
        open_models(spark, data_dir, settings).family_links
    )
