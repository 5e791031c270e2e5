"""Audit and data quality reports for pipeline operators and rule table maintainers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.grain import RESOURCE
from rollbook.operators import access, audits, crosswalks
from rollbook.operators.relational import union_all
from rollbook.plans.models import open_models
from rollbook.settings import DEFAULTS, Settings, FeatureFlags
from rollbook.sources.dataset import Dataset

SWITCH_PRESETS = {
    "default": FeatureFlags(),
    "lean": FeatureFlags(("assessment", "discipline"), ("cte", "food_service")),
}

# Resource -> the resources it references. _ID_COLUMNS holds the join key for each of those.
_FOREIGN_KEYS = {
    "studentSchoolAssociations": ("students", "schools"),
    "studentSchoolAttendanceEvents": ("students",),
    "studentSectionAttendanceEvents": ("sections",),
    "studentSectionAssociations": ("sections",),
    "sections": ("schools",),
    "grades": ("students", "sections"),
}
_ID_COLUMNS = {
    "students": "student_id",
    "schools": "school_id",
    "sections": "section_id",
}


def load_audit(spark: SparkSession, data_dir: str, sla_hours: int = 24) -> DataFrame:
    """Report row counts, file counts and freshness by tenant, year and resource, with subtotals."""
    return audits.load_audit(Dataset(spark, data_dir).raw.rows(), sla_hours)


def required_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the loaded resources and missing required resources for each tenant-year."""
    dataset = Dataset(spark, data_dir)
    return audits.required_coverage(
        dataset.raw.rows(), dataset.endpoints, settings.required_namespace
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in raw payloads to detect schema drift before staging."""
    return audits.payload_schema_drift(Dataset(spark, data_dir).raw.rows())


def gate_domains(
    spark: SparkSession,
    data_dir: str,
    presets: Mapping[str, FeatureFlags] = SWITCH_PRESETS,
) -> DataFrame:
    """Count the raw rows retained by each feature flag preset, per tenant, year and resource."""
    dataset = Dataset(spark, data_dir)
    counts = dataset.raw.rows().groupBy(*RESOURCE).agg(F.count("*").alias("kept_rows"))
    enabled_presets = [
        F.when(access.is_enabled(flags), name) for name, flags in presets.items()
    ]
    return access.tag_domains(counts, dataset.endpoints).select(
        F.explode(F.array_compact(F.array(*enabled_presets))).alias("setting"),
        *RESOURCE,
        "domain",
        "program_family",
        "kept_rows",
    )


def tenant_scope(
    spark: SparkSession,
    data_dir: str,
    principal: str = "regional_analyst",
    bypass: bool = False,
) -> DataFrame:
    """Filter raw attendance rows to the tenants that the principal is granted access to."""
    dataset = Dataset(spark, data_dir)
    raw_df = dataset.raw.group("raw_attendance").select(
        *RESOURCE, "filename", "file_row_number"
    )
    return access.filter_granted_tenants(
        raw_df, dataset.rules["tenant_grants"], principal, bypass
    )


def crosswalk_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the source codes used by each tenant and whether a crosswalk rule maps them."""
    models = open_models(spark, data_dir, settings)
    events = union_all(
        map(
            models.staged,
            ["studentSchoolAttendanceEvents", "studentSectionAttendanceEvents"],
        )
    )
    lookups = {
        "attendance_events": (
            events,
            "descriptor",
            {"namespace": "namespace", "code": "attendance_event_descriptor"},
        ),
        "grade_levels": (
            models.staged("studentSchoolAssociations"),
            "grade_descriptor",
            {"code": "grade_level"},
        ),
        "discipline_actions": (
            models.staged("disciplineActions"),
            F.explode("disciplines"),
            {"code": "discipline_action"},
        ),
    }
    usage = union_all(
        crosswalks.count_code_usage(
            df, descriptor, models.rules[name], join_keys, settings.default_namespace
        ).withColumn("rule_table", F.lit(name))
        for name, (df, descriptor, join_keys) in lookups.items()
    )
    return usage.select(
        "tenant_code",
        "api_year",
        "rule_table",
        "namespace",
        "code",
        "uses",
        "is_mapped",
    )


def orphan_references(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count foreign key references to missing or deleted students, schools and sections."""
    models = open_models(spark, data_dir, settings)
    staged_dfs = {name: models.staged(name) for name in {*_FOREIGN_KEYS, *_ID_COLUMNS}}
    return audits.count_orphan_references(staged_dfs, _FOREIGN_KEYS, _ID_COLUMNS)


def approx_distinct_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly distinct students in the attendance feed, to detect incomplete loads."""
    return audits.approx_distinct_students(
        Dataset(spark, data_dir).raw.group("raw_attendance")
    )
