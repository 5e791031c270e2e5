"""Reconcile a merged table against a full extract from the sources.

Incremental extracts can miss changes permanently, for example when a watermark advances too far or
deletes are never fetched for an endpoint. A full snapshot of the live documents exposes these gaps.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.naming import is_descriptor_list
from rollbook.functions.payload import project_records
from rollbook.grain import RECORD_KEY, RESOURCE, Scope, in_scopes, collect_scopes
from rollbook.operators.relational import deduplicate_by_max, join_lookup
from rollbook.plans.merge import CHANGE_COLUMNS
from rollbook.runtime import materialize
from rollbook.sources import api
from rollbook.sources.table import ScopedTable, Table


def reconcile(
    table: ScopedTable,
    findings_table: Table,
    transport: api.Transport,
    endpoints_df: DataFrame,
    scopes: Collection[Scope] | None = None,
) -> None:
    """Sync the table's live documents with the source and write the diff to ``findings_table``.

    A record is ``missing`` if it exists only in the source, ``stale`` if the versions differ, and
    ``gone`` if it exists only in the table. Feeds that fail to extract in full are left unchanged.
    """
    source_scopes_df = transport.scopes().where(
        F.lit(True) if scopes is None else in_scopes(scopes)
    )
    feeds_df = api.list_feeds(
        source_scopes_df, endpoints_df.where(~is_descriptor_list())
    ).where("NOT is_delete")
    fetched_df = materialize(
        api.fetch_documents(transport, api.fetch_feed_counts(transport, feeds_df))
    )
    complete_feeds_df = materialize(
        feeds_df.join(fetched_df.where("error IS NOT NULL"), RESOURCE, "left_anti")
    )

    table = table.pinned()
    stored_df = table.read_scopes(collect_scopes(complete_feeds_df)).where(
        "NOT is_delete"
    )
    source_df = deduplicate_by_max(
        project_records(fetched_df), RECORD_KEY, ["change_version"]
    )
    diff_df = materialize(
        join_lookup(
            _diff_records(stored_df, source_df),
            complete_feeds_df,
            RESOURCE,
            "left_semi",
        )
    )
    findings_table.overwrite(
        diff_df.select(*RECORD_KEY, "finding", "stored_version", "source_version")
    )
    if affected_scopes := collect_scopes(diff_df):
        unchanged_df = table.read_scopes(affected_scopes).join(
            diff_df, RECORD_KEY, "left_anti"
        )
        table.replace_scopes(
            affected_scopes, unchanged_df.unionByName(diff_df.select(*CHANGE_COLUMNS))
        )


def _diff_records(stored_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return each mismatched record with the upsert or delete that corrects it."""
    stored_versions_df = stored_df.selectExpr(
        *RECORD_KEY, "change_version AS stored_version"
    )
    source_versions_df = source_df.selectExpr(
        *RECORD_KEY, "change_version AS source_version", "v"
    )
    is_deleted = F.isnull("source_version")
    finding = (
        F.when(is_deleted, "gone")
        .when(F.isnull("stored_version"), "missing")
        .otherwise("stale")
    )
    version = F.coalesce("source_version", "stored_version")
    return (
        stored_versions_df.join(source_versions_df, RECORD_KEY, "full")
        .where("stored_version IS DISTINCT FROM source_version")
        .withColumns(
            {"finding": finding, "is_delete": is_deleted, "change_version": version}
        )
    )
