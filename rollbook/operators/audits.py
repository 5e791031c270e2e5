"""Data quality audits: volume, freshness, coverage, schema drift and referential integrity."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.dates import utc_date
from rollbook.functions.payload import (
    Field,
    document,
    is_json_object,
    project_payload,
    with_parsed_json,
)
from rollbook.grain import RESOURCE, SCOPE_KEY
from rollbook.operators.relational import join_lookup, group_window, union_all

# Placeholder for resources that have no description in the catalog.
NO_DESCRIPTION = "[NO DESCRIPTION FOUND]"

# A theta sketch is exact up to its 2^14 entries, with a standard error of 0.8% beyond that.
_SKETCH_SIZE_LOG2 = 14


def load_audit(raw_df: DataFrame, sla_hours: int) -> DataFrame:
    """Report row, duplicate and file counts and freshness per resource, year, tenant and overall.

    Staleness is measured against the latest pull overall. To get exact distinct counts without
    shuffling the rows, each task aggregates the row numbers of a file into bitmaps.
    """
    bitmaps_df = raw_df.groupBy(
        *RESOURCE, "filename", F.expr("shiftright(file_row_number, 6) AS word")
    ).agg(
        F.expr("bit_or(shiftleft(1L, CAST(file_row_number & 63 AS INT))) AS seen"),
        F.count("*").alias("rows"),
        F.max("pull_timestamp").alias("last_pull"),
    )
    grains = ["total", "tenant", "year", "resource"]
    rollup_levels = [
        F.struct(
            F.lit(grain).alias("grain"),
            *(
                F.when(F.lit(index < depth), F.col(key)).alias(key)
                for index, key in enumerate(RESOURCE)
            ),
        )
        for depth, grain in enumerate(grains)
    ]
    totals_df = (
        bitmaps_df.select(
            "filename",
            "word",
            "seen",
            "rows",
            "last_pull",
            F.inline(F.array(*rollup_levels)),
        )
        .groupBy("grain", *RESOURCE, "filename", "word")
        .agg(
            F.bit_count(F.bit_or("seen")).alias("distinct_rows"),
            F.sum("rows").alias("rows"),
            F.max("last_pull").alias("last_pull"),
        )
        .groupBy("grain", *RESOURCE)
        .agg(
            F.sum("rows").alias("row_count"),
            F.expr("sum(rows - distinct_rows) AS repeated_rows"),
            F.count_distinct("filename").alias("file_count"),
            F.max("last_pull").alias("last_pull"),
        )
    )
    audit_time = raw_df.agg(F.max("pull_timestamp")).scalar()
    age_micros = F.unix_micros(audit_time) - F.unix_micros("last_pull")
    return totals_df.withColumn("is_stale", age_micros > sla_hours * 3_600_000_000)


def get_required_endpoints(endpoints_df: DataFrame, namespace: str) -> DataFrame:
    """Return the names of endpoints that require a table, whether or not a source serves them."""
    return endpoints_df.where(
        F.col("is_required") & (F.col("namespace") == namespace)
    ).select("name")


def required_coverage(
    raw_df: DataFrame, endpoints_df: DataFrame, namespace: str
) -> DataFrame:
    """Return the row count of every loaded or required resource in each scope."""
    loaded_df = raw_df.groupBy(*RESOURCE).agg(F.count("*").alias("rows"))
    required_df = get_required_endpoints(endpoints_df, namespace).agg(
        F.collect_list(F.expr("struct(name, 0L AS rows, true AS is_required)"))
    )
    # Attach the required names to one resource per scope so the raw data is scanned only once.
    is_first_in_scope = (
        F.row_number().over(group_window(SCOPE_KEY).orderBy("name")) == 1
    )
    counts_df = (
        loaded_df.withColumn(
            "extra",
            F.when(is_first_in_scope, required_df.scalar()).otherwise(F.array()),
        )
        .selectExpr(
            *SCOPE_KEY,
            "inline(array_append(extra, struct(name, rows, false AS is_required)))",
        )
        .groupBy(*RESOURCE)
        .agg(
            F.sum("rows").alias("row_count"),
            F.bool_or("is_required").alias("is_required"),
        )
    )
    return join_lookup(
        counts_df, endpoints_df.select("name", "description"), ["name"]
    ).select(
        *RESOURCE,
        "row_count",
        "is_required",
        (F.col("row_count") == 0).alias("is_missing"),
        F.coalesce("description", F.lit(NO_DESCRIPTION)).alias("description"),
    )


def payload_schema_drift(raw_df: DataFrame) -> DataFrame:
    """Profile the top-level fields and their JSON types per resource and data model version."""
    model_key = ["name", "data_model_version"]
    documents_df = (
        with_parsed_json(raw_df)
        .where(is_json_object())
        .select(*model_key, "pull_timestamp", document().alias("document"))
    )
    fields_df = raw_df.sparkSession.tvf.variant_explode_outer(F.col("document").outer())
    json_type = F.expr("""CASE substr(schema_of_variant(value), 1, 4)
            WHEN 'STRI' THEN 'string'
            WHEN 'OBJE' THEN 'object'
            WHEN 'ARRA' THEN 'array'
            WHEN 'BOOL' THEN 'boolean'
            WHEN 'VOID' THEN 'null'
            ELSE 'number'
        END""")
    counts_df = (
        documents_df.lateralJoin(fields_df)
        .groupBy(*model_key, F.col("key").alias("field"), json_type.alias("json_type"))
        .agg(
            F.count("*").alias("row_count"),
            # Count each document once: by its first field, or by its null row if it is empty.
            F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("documents"),
            F.min("pull_timestamp").alias("first_seen"),
            F.max("pull_timestamp").alias("last_seen"),
        )
    )
    return (
        counts_df.withColumn(
            "share",
            F.col("row_count") / F.sum("documents").over(group_window(model_key)),
        )
        .where("field IS NOT NULL")
        .select(
            *model_key,
            "field",
            "json_type",
            "row_count",
            "share",
            "first_seen",
            "last_seen",
        )
    )


def count_orphan_references(
    staged_dfs: Mapping[str, DataFrame],
    references: Mapping[str, Sequence[str]],
    id_columns: Mapping[str, str],
) -> DataFrame:
    """Count staged records whose foreign key has no match in the staged target resource.

    ``references`` maps each referencing resource to its targets. ``id_columns`` maps each target
    to its ID column, which has the same name on both sides.
    """

    def unpivot_ids(df: DataFrame, name: str, targets: Sequence[str]) -> DataFrame:
        id_exprs = [
            F.col(id_columns[target]).cast("string").alias(target) for target in targets
        ]
        ids_df = df.select(*SCOPE_KEY, F.lit(name).alias("name"), *id_exprs)
        return ids_df.unpivot(RESOURCE, list(targets), "target", "missing_id")

    referenced_df = union_all(
        unpivot_ids(staged_dfs[name], name, targets)
        for name, targets in references.items()
    )
    existing_df = union_all(
        unpivot_ids(staged_dfs[target], target, [target]) for target in id_columns
    )
    return (
        referenced_df.where("missing_id IS NOT NULL")
        .groupBy(*RESOURCE, "target", "missing_id")
        .agg(F.count("*").alias("orphan_records"))
        .join(existing_df, [*SCOPE_KEY, "target", "missing_id"], "left_anti")
        .select(*RESOURCE, "target", "missing_id", "orphan_records")
    )


def approx_distinct_students(raw_df: DataFrame) -> DataFrame:
    """Estimate distinct students in the raw data per tenant and pull month, per tenant and overall.

    Sketches are built once per month and merged for the subtotals. A theta sketch depends only on
    the set of students, so row order and duplicates do not affect the estimate.
    """
    student_id_field = Field("student_id", "studentReference.studentUniqueId")
    student_hash = F.xxhash64("tenant_code", "student_id")
    monthly_df = (
        project_payload(raw_df, [student_id_field])
        .where("student_id IS NOT NULL")
        .groupBy(
            "tenant_code",
            F.trunc(utc_date("pull_timestamp"), "month").alias("pull_month"),
        )
        .agg(
            F.count("*").alias("rows"),
            F.theta_sketch_agg(student_hash, _SKETCH_SIZE_LOG2).alias("sketch"),
        )
    )
    estimate = F.theta_sketch_estimate(F.theta_union_agg("sketch", _SKETCH_SIZE_LOG2))
    grain_sql = (
        "CASE grouping_id() WHEN 0 THEN 'month' WHEN 1 THEN 'tenant' ELSE 'total' END"
    )
    return (
        monthly_df.rollup("tenant_code", "pull_month")
        .agg(
            F.expr(grain_sql).alias("grain"),
            F.sum("rows").alias("row_count"),
            F.round(estimate).cast("bigint").alias("approx_students"),
        )
        .select("grain", "tenant_code", "pull_month", "row_count", "approx_students")
    )
