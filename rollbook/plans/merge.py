"""Merge batches of upserts and deletes into a stored table (merge-on-read).

A merge appends the batch's latest change per record, so its cost depends only on the batch size.
Reads return the latest change per record, and ``compact`` can drop superseded changes later.
Tombstones are kept permanently: dropping one would let an older, late-arriving upsert restore the
deleted record. The latest change always takes precedence, so replaying a batch is idempotent.
"""

from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from rollbook.functions.payload import project_records
from rollbook.grain import RECORD_KEY, Scope
from rollbook.operators.relational import deduplicate_by_max
from rollbook.sources.table import ScopedTable

CHANGE_COLUMNS = [*RECORD_KEY, "change_version", "is_delete", "v"]


def upsert_records(
    table: ScopedTable, batch_df: DataFrame, order_by: Sequence[str]
) -> None:
    """Atomically upsert a batch, keeping the row with the highest ``order_by`` for each record."""
    table = table.pinned()
    live_version = table.live_version()
    draft = table.write_draft(deduplicate_by_max(batch_df, RECORD_KEY, order_by))
    if draft.folders or not live_version:
        folders = [*(live_version.folders if live_version else []), *draft.folders]
        table.publish(replace(draft, folders=folders, newest_by=order_by))


def merge_changes(table: ScopedTable, changes_df: DataFrame) -> None:
    """Merge a batch of API changes, resolving conflicts by change version."""
    upsert_records(
        table,
        project_records(changes_df).select(*CHANGE_COLUMNS),
        ["change_version", "is_delete"],
    )


def read_merged_documents(table: ScopedTable) -> DataFrame:
    """Read the current, non-deleted documents from a table maintained by ``merge_changes``."""
    return table.read().where("NOT is_delete").drop("is_delete")


def read_stored_changes(table: ScopedTable, scopes: Collection[Scope]) -> DataFrame:
    """Read all changes still stored for the given scopes, including superseded ones."""
    return table.read_scopes(scopes, replace(table.required_version(), newest_by=()))


def compact(table: ScopedTable, min_batches: int = 2) -> list[Scope]:
    """Drop superseded changes in scopes with at least ``min_batches``, and return those scopes."""
    table = table.pinned()
    scopes = sorted(
        scope
        for scope, count in table.folders_per_scope().items()
        if count >= min_batches
    )
    if scopes:
        table.replace_scopes(scopes, table.read_scopes(scopes))
    return scopes
