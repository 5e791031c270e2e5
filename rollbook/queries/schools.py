"""Organization, course, learning standard, section and staff queries."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import crosswalks, graphs, organizations, teaching
from rollbook.plans.models import open_models
from rollbook.settings import DEFAULTS, Settings


def org_hierarchy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each school with its district and state agency."""
    return open_models(spark, data_dir, settings).org_hierarchy


def network_membership(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each organization's network memberships, classified by network purpose."""
    models = open_models(spark, data_dir, settings)
    return organizations.network_membership(
        models.staged("educationOrganizationNetworkAssociations"),
        models.staged("educationOrganizationNetworks"),
        models.rules["network_association_types"],
    )


def course_level_flags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot course level characteristics, such as honors or dual credit, into flag columns."""
    models = open_models(spark, data_dir, settings)
    pivot_spec = crosswalks.characteristic_pivot(
        *models.pivot_rules("course_level_characteristics")
    )
    course_cols = [*teaching.COURSE_KEY, "course_title"]
    return crosswalks.pivot_lists(models.staged("courses"), course_cols, pivot_spec)


def learning_standard_tree(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve each standard's root, depth and subtree size, flagging missing parents and cycles."""
    standards = open_models(spark, data_dir, settings).staged("learningStandards")
    return graphs.resolve_hierarchy(standards, "standard_id", "parent_id")


def section_roster(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each section enrollment with its course, session and teachers."""
    return open_models(spark, data_dir, settings).section_roster


def staff_assignments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each staff member's active assignments and employer as of the check date."""
    models = open_models(spark, data_dir, settings)
    return teaching.get_active_staff_assignments(
        models.staged("staffEducationOrganizationAssignmentAssociations"),
        models.staged("staffs"),
        models.staged("staffEducationOrganizationEmploymentAssociations"),
        settings.school_year.check_date(),
    )


def teacher_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each teacher's sections, co-taught sections and students."""
    models = open_models(spark, data_dir, settings)
    return teaching.compute_teacher_load(
        models.keyed("staffSectionAssociations"),
        models.keyed("studentSectionAssociations"),
    )
