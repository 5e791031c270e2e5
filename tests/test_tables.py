"""Tests for table storage: publishing, scope replacement, merging and purging."""

import itertools
from datetime import timedelta

import pytest

from rollbook.grain import Scope
from rollbook.operators.relational import union_all
from rollbook.plans import merge
from rollbook.plans.publish import check_keys, count_bad_keys, write_audit_publish
from rollbook.plans.reconcile import reconcile
from rollbook.plans.retention import purge_expired
from rollbook.sources.api import PAGE_KEY, ChangeLogTransport
from rollbook.sources.location import Location
from rollbook.sources.schemas import API_CHANGES_SCHEMA
from rollbook.sources.table import ScopedTable, Table, WriteConflict
from tests.support.inputs import Stop, multiset, day, create_df, pull_time, rows, stop

SCOPED_SCHEMA = "tenant_code string, api_year int, n int"


def numbers(spark, *values):
    return create_df(spark, "n int", [(value,) for value in values])


def test_publish_requires_unique_non_null_keys(spark, warehouse):
    table = warehouse.table("wh", "numbers")
    assert not write_audit_publish(table, numbers(spark, 1, 1), ["n"]).passed
    with pytest.raises(FileNotFoundError):
        table.read()
    assert write_audit_publish(table, numbers(spark, 1, 2), ["n"]).passed
    assert write_audit_publish(
        table, numbers(spark, 3, 3, 3, 4, None, None), ["n"]
    ) == (6, 2, 1)
    assert rows(table.read(), "n") == multiset(1, 2)
    assert len(table.unused_folders()) == 2
    assert write_audit_publish(table, numbers(spark), ["n"]).passed
    assert table.read().isEmpty()


def test_readers_are_isolated_from_failed_and_committed_writes(
    spark, warehouse, monkeypatch
):
    table = warehouse.table("wh", "numbers")
    table.overwrite(numbers(spark, 1))
    snapshot_df = table.read()
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Table, "publish", stop)
        table.overwrite(numbers(spark, 2))
    assert rows(table.read(), "n") == multiset(1)
    table.overwrite(table.read().selectExpr("n + 10 AS n"))
    table.append(numbers(spark, 12))
    assert (rows(snapshot_df, "n"), rows(table.read(), "n")) == (
        multiset(1),
        multiset(11, 12),
    )


def test_appends_are_compacted_without_data_loss(spark, warehouse, monkeypatch):
    monkeypatch.setattr("rollbook.sources.table._MAX_APPENDED_FOLDERS", 2)
    table = warehouse.table("audit", "numbers")
    for number in range(4):
        table.append(numbers(spark, number))
    assert rows(table.read(), "n") == multiset(0, 1, 2, 3)
    assert len(table.unused_folders()) == 2


def test_replace_scopes_does_not_rewrite_other_partitions(spark, tmp_path):
    table = ScopedTable(Location(spark, tmp_path / "odd [name] here"))
    tenants = ["007", "", "a/b=c %", "école_2", "kept"]
    table.overwrite(
        create_df(spark, SCOPED_SCHEMA, [(tenant, 2024, 1) for tenant in tenants])
    )
    untouched_files = table.read_scopes([Scope("kept", 2024)]).inputFiles()

    scopes = [Scope(tenant, 2024) for tenant in [*tenants[:4], "new"]]
    table.replace_scopes(
        scopes, create_df(spark, SCOPED_SCHEMA, [("007", 2024, 2), ("new", 2024, 2)])
    )

    assert rows(table.read(), "tenant_code n") == multiset(
        ("007", 2), ("new", 2), ("kept", 1)
    )
    assert untouched_files and set(untouched_files) < set(table.read().inputFiles())
    with pytest.raises(ValueError, match="outside the scopes"):
        table.replace_scopes(
            scopes, create_df(spark, SCOPED_SCHEMA, [("kept", 2024, 3)])
        )


def test_merge_is_order_independent_and_idempotent(inputs, warehouse):
    changes = {
        "early": [(1, "deleted", False), (2, "revived", False), (3, "updated", False)],
        "middle": [(4, "deleted", True), (5, "revived", True), (6, "unknown", True)],
        "late": [(7, "revived", False), (8, "updated", False)],
    }
    batches = {}
    for name, batch in changes.items():
        for version, record_id, is_delete in batch:
            inputs.change(version, "grades", f'{{ "id": "{record_id}" }}', is_delete)
        inputs.change(100 + len(batches), "grades", "{}")
        batches[name] = create_df(
            inputs.spark, API_CHANGES_SCHEMA, inputs.tables.pop("api_changes")
        )
    for order in (
        ["early", "middle", "late", "early"],
        ["late", "middle", "early", "middle"],
    ):
        table = warehouse.scoped_table("build", "_".join(order))
        for name in order:
            merge.merge_changes(table, batches[name])
        assert rows(merge.read_merged_documents(table), "change_version v") == multiset(
            (7, '{ "id": "revived" }'), (8, '{ "id": "updated" }')
        )


def test_merge_appends_only_its_batch_and_compaction_drops_superseded_rows(
    inputs, warehouse
):
    table = warehouse.scoped_table("build", "documents")

    def merge_batch(*changes):
        for version, record_id, is_delete, tenant in changes:
            inputs.change(
                version, "grades", f'{{"id": "{record_id}"}}', is_delete, tenant
            )
        batch_df = create_df(
            inputs.spark, API_CHANGES_SCHEMA, inputs.tables.pop("api_changes")
        )
        merge.merge_changes(table, batch_df)
        return set(table.read().inputFiles())

    def count_rows(files):
        return inputs.spark.read.parquet(*files).count()

    files_before = merge_batch(
        *((n, n, False, "north") for n in range(50)), (1, 1, False, "quiet")
    )
    files_after = merge_batch((99, 7, True, "north"))
    assert files_before < files_after and count_rows(files_after - files_before) == 1
    assert merge.compact(table) == [Scope("north", 2024)] and merge.compact(table) == []
    assert count_rows(table.read().inputFiles()) == 51
    merge_batch((7, 7, False, "north"))
    assert merge.read_merged_documents(table).count() == 50


def test_reconcile_repairs_table_only_from_complete_snapshots(inputs, warehouse):
    class PartialOutageTransport(ChangeLogTransport):
        def fetch(self, pages):
            failed_df = pages.where("tenant_code = 'down'").selectExpr(
                *PAGE_KEY, "'timed out' AS error"
            )
            return union_all(
                [super().fetch(pages.where("tenant_code != 'down'")), failed_df]
            )

    def create_changes_df(**versions):
        for tenant, (record_id, version) in itertools.product(
            ("north", "down"), versions.items()
        ):
            inputs.change(version, "grades", f'{{"id": "{record_id}"}}', tenant=tenant)
        return create_df(
            inputs.spark, API_CHANGES_SCHEMA, inputs.tables.pop("api_changes")
        )

    inputs.endpoint("grades")
    table = warehouse.scoped_table("build", "stored")
    findings = warehouse.table("audit", "found")
    merge.merge_changes(table, create_changes_df(same=1, stale=2, gone=3, ahead=9))
    source = PartialOutageTransport(
        create_changes_df(same=1, stale=5, missing=6, ahead=4)
    )
    reconcile(table, findings, source, inputs.dataset().endpoints)
    assert rows(findings.read(), "finding stored_version source_version") == multiset(
        ("stale", 2, 5), ("stale", 9, 4), ("gone", 3, None), ("missing", None, 6)
    )
    assert rows(
        merge.read_merged_documents(table), "tenant_code change_version"
    ) == multiset(
        *(("north", n) for n in (1, 4, 5, 6)), *(("down", n) for n in (1, 2, 3, 9))
    )
    reconcile(table, findings, source, inputs.dataset().endpoints)
    assert findings.read().isEmpty()


def test_write_from_stale_version_raises_conflict(spark, warehouse):
    table = warehouse.table("wh", "numbers")
    stale_table = table.pinned()
    table.overwrite(numbers(spark, 1))
    with pytest.raises(WriteConflict):
        stale_table.append(numbers(spark, 2))
    assert rows(table.read(), "n") == multiset(1)


def test_key_check_is_exact_for_date_keys_and_allows_nullable_columns(spark):
    data = [(None, day(n)) for n in [*range(-70, 70), 5, 5, 69]] + [
        (1, None),
        (1, None),
    ]
    df = create_df(spark, "n int, on date", data)
    key = ["n?", "on"]
    key_check = check_keys(df, key)
    assert key_check == (145, 2, 2) and count_bad_keys(df, key, key_check) == 3
    assert check_keys(df.distinct().dropna(subset="on"), key).passed


def test_merging_empty_batch_creates_empty_table(spark, warehouse):
    table = warehouse.scoped_table("build", "documents")
    merge.merge_changes(table, create_df(spark, API_CHANGES_SCHEMA, []))
    assert merge.read_merged_documents(table).isEmpty()


def test_purge_retains_rows_at_cutoff_or_with_null_timestamp(spark, warehouse):
    table = warehouse.table("audit", "runs")
    as_of = pull_time(90)
    timestamps = [pull_time(0) - timedelta(microseconds=1), pull_time(0), None]
    runs_df = create_df(
        spark, "n int, started_at timestamp", zip(itertools.count(), timestamps)
    )
    table.overwrite(runs_df, remembered="yes")

    assert purge_expired(table, as_of, dry_run=True).first().expired_rows == 1
    assert table.read().count() == 3
    assert purge_expired(table, as_of).first().expired_rows == 1
    assert rows(table.read(), "n") == multiset(1, 2)
    assert purge_expired(table, as_of).first().expired_rows == 0
    assert table.notes() == {"remembered": "yes"}
