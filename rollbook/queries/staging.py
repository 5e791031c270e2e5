"""Queries that stage raw JSON into deduplicated, typed tables and build the warehouse."""

from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.descriptors import code_of
from rollbook.functions.payload import Field
from rollbook.grain import STUDENT_KEY, STUDENT_SECTION_KEY
from rollbook.operators import records, staging
from rollbook.operators.enrollment import ENROLLMENT_KEY
from rollbook.operators.relational import join_lookup
from rollbook.plans import build, load, stage
from rollbook.plans.catalog import CORE_MODELS
from rollbook.plans.models import open_models
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources.dataset import Dataset, Warehouse
from rollbook.sources.location import Location
from rollbook.sources.sql_models import read_sql_models

# State and district extension fields on enrollment records.
ENROLLMENT_EXTENSIONS = (
    Field("resident_district_id", "_ext.state.residentDistrictId", "bigint"),
    Field("fte", "_ext.state.fte", "decimal"),
    Field("bus_route", "_ext.local.busRoute"),
    Field("is_open_enrollment", "_ext.local.openEnrollment", "boolean"),
)
_EXTENDED_SETTINGS = replace(
    DEFAULTS, extensions={"studentSchoolAssociations": ENROLLMENT_EXTENSIONS}
)

EARLIER_BUILD_TIME = datetime(2024, 11, 3, tzinfo=UTC)


def stage_all_resources(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    root: str | None = None,
) -> DataFrame:
    """Write each resource's staging table and return the row counts after each staging step."""
    required_resources = load.get_required_resources(
        Dataset(spark, data_dir).endpoints, settings
    )
    models = open_models(spark, data_dir, settings)
    warehouse = Warehouse.at(spark, root)
    return stage.stage_resources(
        warehouse, models, [*settings.resources, *required_resources]
    )


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    root: str | None = None,
) -> DataFrame:
    """Rebuild the core models and return each model's row count per tenant and year."""
    warehouse = Warehouse.at(spark, root)
    options = build.BuildOptions(CORE_MODELS)
    runs = build.build(
        warehouse, open_models(spark, data_dir, settings), options=options
    )
    return build.count_rows_per_scope(warehouse, runs)


def build_custom_models(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    root: str | None = None,
) -> DataFrame:
    """Build the attendance and suspension scorecard, which is defined by two SQL models."""
    warehouse = Warehouse.at(spark, root)
    model_name = "attendance_scorecard"
    sql_models = read_sql_models(
        Location(spark, f"file://{Path(__file__).parent}/scorecard")
    )
    options = build.BuildOptions([model_name])
    build.build(warehouse, open_models(spark, data_dir, settings), sql_models, options)
    return warehouse.table("wh", model_name).read()


def latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each record, flagging those deleted by a tombstone."""
    raw_store = Dataset(spark, data_dir).raw
    return records.get_latest_version(raw_store.rows(), raw_store.tombstones())


def record_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each enrollment record's version history with validity intervals (SCD Type 2)."""
    resource = settings.resource("studentSchoolAssociations")
    raw_df, tombstones = open_models(spark, data_dir, settings).raw_rows([resource])
    changes = records.build_change_log(raw_df, tombstones, resource.all_fields)
    tracked_cols = {
        name: F.col(name)
        for name in ("student_id", "school_id", "entry_date", "exit_date")
    }
    tracked_cols["withdraw_code"] = code_of("exit_descriptor")
    return records.build_record_history(changes, tracked_cols).drop("name")


def snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    since: datetime = EARLIER_BUILD_TIME,
) -> DataFrame:
    """Return the grades added, removed or changed by pulls at or after ``since``."""
    models = open_models(spark, data_dir, settings)
    previous_df = models.where(F.col("pull_timestamp") < F.lit(since)).staged("grades")
    key_cols = [*STUDENT_SECTION_KEY, "period_sequence"]
    return records.diff_snapshots(
        previous_df, models.staged("grades"), key_cols, "letter"
    )


def project_students(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Project student records to typed columns, regardless of the source's data model version."""
    students = open_models(spark, data_dir, settings).staged("students")
    return students.select(
        *STUDENT_KEY,
        "record_id",
        "first_name",
        "last_name",
        "birth_date",
        "data_model_version",
        "pull_timestamp",
    )


def enrollment_extensions(
    spark: SparkSession, data_dir: str, settings: Settings = _EXTENDED_SETTINGS
) -> DataFrame:
    """Return each enrollment with any extension fields configured in ``settings``."""
    resource = "studentSchoolAssociations"
    enrollments = open_models(spark, data_dir, settings).staged(resource)
    extension_cols = (
        F.col(field.name).cast("double") if field.type == "decimal" else field.name
        for field in settings.extension(resource)
    )
    return enrollments.select(*ENROLLMENT_KEY, *extension_cols)


def surrogate_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return section enrollments with surrogate keys and whether each matches a dimension row."""
    models = open_models(spark, data_dir, settings)
    fact_df = staging.add_surrogate_keys(
        models.staged("studentSectionAssociations"), settings.surrogate_keys
    )
    for entity, resource in {"student": "students", "section": "sections"}.items():
        dim_df = staging.add_surrogate_keys(
            models.staged(resource), settings.surrogate_keys
        )
        lookup_df = dim_df.selectExpr(f"k_{entity}", f"true AS {entity}_found")
        fact_df = join_lookup(fact_df, lookup_df, [f"k_{entity}"]).fillna(
            {f"{entity}_found": False}
        )
    return fact_df.select(
        *STUDENT_SECTION_KEY,
        "begin_date",
        "student_found",
        "section_found",
        "k_student",
        "k_section",
        "k_student_section",
    )


def flatten_addresses(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Explode student addresses into a child table, keeping each address's array position."""
    associations = open_models(spark, data_dir, settings).staged(
        "studentEducationOrganizationAssociations"
    )
    return staging.explode_list_column(
        associations, [*STUDENT_KEY, "org_id"], "addresses"
    ).select(
        *STUDENT_KEY,
        "org_id",
        "list_position",
        code_of("type_descriptor").alias("address_type"),
        "street",
        "city",
        "postal_code",
    )


def resolve_descriptors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve each enrollment's grade level and exit reason against the tenant's code lists."""
    return open_models(spark, data_dir, settings).resolve_descriptors
