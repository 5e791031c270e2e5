"""Transform raw JSON into current, typed rows, deduplicated by natural key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.payload import (
    RECORD_ID,
    name_filter_sql,
    project_payload_by_resource,
)
from rollbook.grain import RECORD_KEY, RESOURCE, SCOPE_KEY
from rollbook.operators.records import (
    CHANGE_ORDER,
    RECORD_VERSION_ORDER,
    current_records,
    latest_change_agg,
)
from rollbook.operators.relational import deduplicate_by_max, union_all
from rollbook.runtime import compute_task_count
from rollbook.sources.resources import Resource

LINEAGE_COLUMNS = ["record_id", "data_model_version", *RECORD_VERSION_ORDER]

# Sized so that a task can sort its rows by record and then by key without spilling to disk.
_COPIES_PER_TASK = 200_000


def get_keyed_records(
    raw: DataFrame, tombstones: DataFrame, resource: Resource
) -> DataFrame:
    """Return a resource's current records with no null natural key column. Keys may repeat."""
    current = current_records(raw, tombstones, resource.all_fields)
    return current.dropna(subset=resource.key_columns)


def get_staging_columns(resource: Resource) -> list[str]:
    """Return the scope, natural key, field and lineage column names of a staging table."""
    return [
        *SCOPE_KEY,
        *resource.key_columns,
        *(field.name for field in resource.fields),
        *LINEAGE_COLUMNS,
    ]


def deduplicate_by_natural_key(records: DataFrame, resource: Resource) -> DataFrame:
    """Keep the latest record per natural key, as a source may give one entity several ids."""
    latest = deduplicate_by_max(
        records, [*SCOPE_KEY, *resource.key_columns], RECORD_VERSION_ORDER
    )
    return latest.selectExpr(
        *(f"`{column}`" for column in get_staging_columns(resource))
    )


def stage_with_account(
    raw: DataFrame,
    deletes: DataFrame,
    resources: Sequence[Resource],
    size: int | None = None,
) -> DataFrame:
    """Stage several resources with row counts for reconciliation, shuffling their fields once.

    ``deletes`` holds the resources' tombstones with ``record_id``. The result has the columns of
    all resources, a status in ``fate``, and the number of ``raw_rows`` and ``records`` each row
    represents. ``staged`` rows match the output of ``deduplicate_by_natural_key``. ``no_id`` and
    ``no_key`` rows keep their raw payload in ``v``. The rest represent ``deleted`` records, or
    ``superseded`` versions of records that are counted elsewhere.

    Record versions are bucketed by natural key, so one task deduplicates a bucket both by record
    and by key. The output is ordered by key, which compresses well. The bucket count is derived
    from ``size``, the approximate raw row count. If it is omitted, the rows are counted, which
    costs an extra scan.
    """
    buckets = compute_task_count(
        raw.sparkSession, raw.count() if size is None else size, _COPIES_PER_TASK
    )
    fields = list(
        dict.fromkeys(f.name for resource in resources for f in resource.all_fields)
    )
    resources_by_key_column = {
        name: [r.name for r in resources if name in r.key_columns]
        for name in sorted(fields, key=lambda name: name != "student_id")
    }
    key_exprs = [
        F.expr(f"IF({name_filter_sql(resource_names)}, `{name}`, NULL)")
        for name, resource_names in resources_by_key_column.items()
        if resource_names
    ]
    invalid_row_id = F.expr("IF(fate = 'no_key', record_id, stray_row)")
    row_struct = F.struct(
        *RECORD_VERSION_ORDER, "record_id", "data_model_version", *fields, "v"
    )
    return (
        _classify_records(raw, deletes, resources, fields, buckets)
        .groupBy(*RESOURCE, "fate", *key_exprs, invalid_row_id, "_bucket")
        .agg(
            F.max(row_struct).alias("newest"),
            F.sum("raw_rows").alias("raw_rows"),
            F.expr("count_if(fate NOT IN ('no_id', 'superseded')) AS records"),
        )
        .select(*RESOURCE, "fate", "raw_rows", "records", "newest.*")
    )


def _classify_records(
    raw: DataFrame,
    deletes: DataFrame,
    resources: Sequence[Resource],
    fields: Sequence[str],
    buckets: int,
) -> DataFrame:
    """Return the latest row per record and bucket, with its status in ``fate``.

    Rows without a record id are kept individually, identified by ``stray_row``.
    """
    has_key = " OR ".join(_not_null_predicate(r, r.key_columns) for r in resources)
    record_versions = project_payload_by_resource(
        raw, {r.name: [RECORD_ID, *r.all_fields] for r in resources}
    )
    record_versions = record_versions.withColumns(
        {
            "v": F.expr(f"IF(record_id IS NOT NULL AND ({has_key}), NULL, v)"),
            "is_tombstone": F.lit(False),
            "_bucket": _bucket(resources, buckets),
        }
    )
    changes = union_all(
        [record_versions, _find_superseded_copies(record_versions, deletes, buckets)]
    )
    change_struct = F.struct(*RECORD_VERSION_ORDER, "data_model_version", *fields, "v")
    fallback_id_sql = "IF(record_id IS NULL, concat(file_row_number, ' ', filename), NULL) AS stray_row"
    status = (
        F.when(F.isnull("record_id"), "no_id")
        .when(F.isnotnull("_verdict"), F.col("_verdict"))
        .when(F.expr(has_key), "staged")
        .otherwise("no_key")
    )
    return (
        changes.repartitionById(buckets, "_bucket")
        .groupBy("record_id", *RESOURCE, F.expr(fallback_id_sql), "_bucket")
        .agg(
            latest_change_agg(changes, change_struct).alias("last"),
            F.max("_verdict").alias("_verdict"),
            F.count_if(~F.col("is_tombstone")).alias("raw_rows"),
        )
        .select("*", "last.*")
        .withColumn("fate", status)
    )


def _not_null_predicate(resource: Resource, columns: Sequence[str]) -> str:
    return " AND ".join(
        [
            name_filter_sql([resource.name]),
            *(f"`{name}` IS NOT NULL" for name in columns),
        ]
    )


def _bucket(resources: Sequence[Resource], buckets: int) -> Column:
    """Return a hash bucket id that co-locates rows with the same natural key or student.

    Rows without a key or id are spread across buckets.
    """
    cases = [
        "WHEN record_id IS NULL THEN xxhash64(concat(file_row_number, ' ', filename))"
    ]
    for resource in resources:
        columns = (
            ["student_id"]
            if "student_id" in resource.key_columns
            else resource.key_columns
        )
        hash_args = ", ".join(f"`{name}`" for name in (*SCOPE_KEY, *columns))
        cases.append(
            f"WHEN {_not_null_predicate(resource, columns)} THEN xxhash64({hash_args})"
        )
    return F.expr(
        f"INT(pmod(CASE {' '.join(cases)} ELSE xxhash64(record_id) END, {buckets:d}))"
    )


def _find_superseded_copies(
    record_versions: DataFrame, deletes: DataFrame, tasks: int
) -> DataFrame:
    """Return a ``_verdict`` for each bucket with versions of a record but not its latest change.

    Only ids and ordering columns are shuffled. To count a deleted record once, only its first
    bucket is marked ``deleted`` and the others are marked ``superseded``. If the latest change has
    no ``change_version``, its bucket gets a null verdict and the maximum ``change_version``, which
    excludes the lower versions in that bucket.
    """
    changes = union_all(
        [record_versions, deletes.withColumn("is_tombstone", F.lit(True))]
    )
    version_columns = [name for name in changes.columns if name == "change_version"]
    mismatch_predicates = (
        f"{name} IS DISTINCT FROM last.{name}" for name in ("_bucket", *version_columns)
    )
    status_sql = """CASE
        WHEN _bucket = last._bucket THEN NULL
        WHEN last.is_tombstone AND position = 0 THEN 'deleted'
        ELSE 'superseded'
    END AS _verdict"""
    return (
        changes.repartition(tasks, *RECORD_KEY)
        .groupBy("record_id", *RESOURCE)
        .agg(
            latest_change_agg(
                changes, F.struct(*CHANGE_ORDER, "_bucket", *version_columns)
            ).alias("last"),
            F.sort_array(F.collect_set("_bucket")).alias("buckets"),
            *(F.max(name).alias(name) for name in version_columns),
        )
        .selectExpr("*", "posexplode(buckets) AS (position, _bucket)")
        .where(" OR ".join(mismatch_predicates))
        .selectExpr(*RECORD_KEY, "_bucket", *version_columns, status_sql)
    )


def compute_staging_funnel(classified_rows: DataFrame) -> DataFrame:
    """Count the rows left after each step of ``stage_with_account``, per scope and resource."""
    return classified_rows.groupBy(*RESOURCE).agg(
        F.sum("raw_rows").alias("raw_rows"),
        F.sum("records").alias("records"),
        F.expr("sum(IF(fate = 'deleted', 0, records)) AS current_records"),
        F.expr("count_if(fate = 'no_key') AS keyless_records"),
        F.expr("count_if(fate = 'staged') AS staged_rows"),
    )


def surrogate_key(columns: Sequence[str]) -> Column:
    """Return a hash of the scope and ``columns``, or null if any of ``columns`` is null.

    The hash is stable across tables and runs. Hashing a JSON array prevents collisions such as
    ``("ab", "c")`` and ``("a", "bc")``.
    """
    key_parts = ", ".join(
        f"CAST(`{column}` AS STRING)" for column in (*SCOPE_KEY, *columns)
    )
    all_not_null = " AND ".join(f"`{column}` IS NOT NULL" for column in columns)
    return F.expr(f"IF({all_not_null}, md5(to_json(array({key_parts}))), NULL)")


def add_surrogate_keys(rows: DataFrame, keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add each configured surrogate key whose source columns are all present."""
    available_columns = set(rows.columns)
    return rows.withColumns(
        {
            key: surrogate_key(columns)
            for key, columns in keys.items()
            if available_columns >= set(columns)
        }
    )


def explode_list_column(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Explode an array of structs. A null or empty array gives one row with ``list_position`` 0."""
    return rows.select(*keys, F.inline_outer(column)).fillna({"list_position": 0})
