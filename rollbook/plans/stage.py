"""Jobs that write a typed staging table for each resource."""

from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.functions.payload import project_records
from rollbook.grain import RECORD_KEY
from rollbook.operators import staging
from rollbook.operators.records import RECORD_VERSION_ORDER
from rollbook.operators.relational import create_empty_df
from rollbook.plans.models import Models
from rollbook.runtime import materialize, run_concurrently
from rollbook.sources.dataset import Warehouse
from rollbook.sources.location import Location
from rollbook.sources.resources import Resource
from rollbook.sources.table import TableWriteSpec, Table, overwrite_tables

# Output columns of ``staging.stage_with_account`` that are common to all resources.
_STAGING_AUDIT_SCHEMA = (
    "tenant_code string, api_year int, name string, record_id string, pull_timestamp timestamp, "
    "filename string, file_row_number bigint, v string, fate string, raw_rows bigint, "
    "records bigint"
)


def stage_resources(
    warehouse: Warehouse,
    models: Models,
    resource_names: Collection[str],
    sizes: Mapping[str, int] | None = None,
) -> DataFrame:
    """Overwrite the staging tables of the given resources; those with no rows get an empty table.

    Resources that share a raw table are staged in a single job, and tombstones are parsed only
    once. Records with a missing id or incomplete key are quarantined in ``audit/unstaged_records``,
    replacing that resource's previous entries. Returns the row count after each step, per scope and
    resource. Pass ``sizes`` (raw row counts per resource), if known, to avoid recounting.
    """
    spark = warehouse.spark
    resources = [models.settings.resource(n) for n in dict.fromkeys(resource_names)]
    deletes = materialize(project_records(models.raw_rows(resources)[1]).drop("v"))
    stage_group = partial(
        _write_staging_tables, warehouse, models, deletes, sizes or {}
    )
    group_outputs = run_concurrently(
        spark, stage_group, _group_compatible_resources(resources)
    )
    if paths := [
        location.literal for locations in group_outputs for location in locations
    ]:
        audit_df = spark.read.schema(_STAGING_AUDIT_SCHEMA).parquet(
            *paths, recursiveFileLookup=True
        )
    else:
        audit_df = create_empty_df(spark, StructType.fromDDL(_STAGING_AUDIT_SCHEMA))

    invalid_df = audit_df.where("fate IN ('no_id', 'no_key')")
    quarantine_df = invalid_df.selectExpr(
        *RECORD_KEY, *RECORD_VERSION_ORDER, "fate AS reason", "v"
    )
    _replace_quarantined_records(warehouse, resource_names, quarantine_df)
    return staging.compute_staging_funnel(audit_df)


def copy_staging_tables(
    source: Warehouse,
    warehouse: Warehouse,
    models: Models,
    resource_names: Collection[str],
) -> dict[str, Table]:
    """Copy the up-to-date staging tables and their quarantined records from ``source``.

    No JSON is parsed, and the copies stay valid if the ``source`` directories are deleted. Returns
    the source tables that were copied, keyed by resource; the other resources still need staging.
    """
    tables = {name: source.staging_table(name).pinned() for name in resource_names}
    fresh_tables = {
        name: table
        for name, table in tables.items()
        if models.is_staged_in(table, name)
    }
    if not fresh_tables or not _get_quarantine_table(source).exists():
        return {}

    def copy_table(name: str) -> None:
        warehouse.staging_table(name).overwrite(
            fresh_tables[name].read(), **fresh_tables[name].notes()
        )

    run_concurrently(warehouse.spark, copy_table, fresh_tables)
    quarantine_df = (
        _get_quarantine_table(source).read().where(F.col("name").isin(*fresh_tables))
    )
    _replace_quarantined_records(warehouse, fresh_tables, quarantine_df)
    return fresh_tables


def _get_quarantine_table(warehouse: Warehouse) -> Table:
    return warehouse.table("audit", "unstaged_records")


def _replace_quarantined_records(
    warehouse: Warehouse, resource_names: Collection[str], df: DataFrame
) -> None:
    quarantine_table = _get_quarantine_table(warehouse).pinned()
    if quarantine_table.exists():
        df = df.unionByName(
            quarantine_table.read().where(~F.col("name").isin(*resource_names))
        )
    quarantine_table.overwrite(df.hint("rebalance"))


def staged_rows(
    models: Models, resource_names: Collection[str], sizes: Mapping[str, int]
) -> dict[str, DataFrame]:
    """Return each resource's staged rows without adding surrogate keys or publishing them.

    Compatible resources are staged together once and materialized to scratch storage, partitioned
    by resource.
    """
    staged_dfs = {}
    for resources in _group_compatible_resources(
        [models.settings.resource(name) for name in resource_names]
    ):
        raw_df, tombstones = models.raw_rows(resources)
        deletes = project_records(tombstones).drop("v")
        df = staging.stage_with_account(
            raw_df, deletes, resources, _get_total_size(resources, sizes)
        )
        df = df.where("fate = 'staged'")
        if len(resources) > 1:
            df = materialize(df, "name")
        for resource in resources:
            resource_df = (
                df.where(F.col("name") == resource.name) if len(resources) > 1 else df
            )
            staged_dfs[resource.name] = resource_df.select(
                *staging.get_staging_columns(resource)
            )
    return staged_dfs


def _get_total_size(
    resources: Sequence[Resource], sizes: Mapping[str, int]
) -> int | None:
    row_counts = [sizes.get(resource.name) for resource in resources]
    return None if None in row_counts else sum(row_counts)


def _group_compatible_resources(resources: Sequence[Resource]) -> list[list[Resource]]:
    """Group resources that share a raw table and have no conflicting column types."""

    def is_compatible(left: Resource, right: Resource) -> bool:
        field_pairs = (
            (a, b)
            for a in left.all_fields
            for b in right.all_fields
            if a.name == b.name
        )
        return left.export == right.export and all(
            a.shape == b.shape for a, b in field_pairs
        )

    groups: list[list[Resource]] = []
    for resource in resources:
        if group := next(
            (g for g in groups if all(is_compatible(resource, other) for other in g)),
            None,
        ):
            group.append(resource)
        else:
            groups.append([resource])
    return groups


def _write_staging_tables(
    warehouse: Warehouse,
    models: Models,
    deletes: DataFrame,
    sizes: Mapping[str, int],
    resources: Sequence[Resource],
) -> list[Location]:
    key_specs = models.settings.surrogate_keys
    resource_names = [resource.name for resource in resources]
    raw_df = models.raw_rows(resources)[0]
    group_deletes = deletes.where(F.col("name").isin(resource_names))
    df = staging.stage_with_account(
        raw_df, group_deletes, resources, _get_total_size(resources, sizes)
    )

    def build_write_spec(resource: Resource) -> TableWriteSpec:
        columns = staging.get_staging_columns(resource)
        columns += [
            key
            for key, source_cols in key_specs.items()
            if set(source_cols) <= set(columns)
        ]
        metadata = {"mark": models.staging_mark(resource.name)}
        return TableWriteSpec(warehouse.staging_table(resource.name), columns, metadata)

    return overwrite_tables(
        [build_write_spec(resource) for resource in resources],
        staging.add_surrogate_keys(df, key_specs),
        part_number=F.array_position(F.lit(resource_names), F.col("name")) - 1,
        published=F.col("fate") == "staged",
    )
