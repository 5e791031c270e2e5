"""Tests for loading files from the landing zone. The malformed paths and lines are synthetic."""

from datetime import date

import pytest

from rollbook.plans import load
from rollbook.queries import ingestion
from rollbook.sources import folders
from rollbook.sources.dataset import Warehouse
from rollbook.sources.schemas import ENVELOPE_SCHEMA
from rollbook.sources.table import Table, WriteConflict
from tests.support.inputs import Inbox, Stop, multiset, create_df, pull_time, rows, stop


@pytest.fixture
def endpoints(inputs):
    inputs.endpoint("students", is_required=True)
    inputs.endpoint("bellSchedules", enabled=None, is_required=True)
    inputs.endpoint(
        "busRoutes", namespace="state", fetch_deletes=None, is_required=True
    )
    inputs.endpoint("sexDescriptors")
    return inputs.dataset().endpoints


def test_lines_are_numbered_routed_and_tagged_with_path_metadata(
    warehouse, inbox, endpoints
):
    body = '{"id":"a"}\r\n\n \t\n{"id":\n {"id":"a"} \n{}'
    filename = inbox.land("students", body, tenant="_no+rth %")
    inbox.land("students_deletes", '{"id":"a"}\n')
    inbox.land("sexDescriptors", "{}\n", tenant="with:colon")
    inbox.land("students", "")

    load.load_inbox(warehouse.raw, inbox.location, endpoints)

    students_df = warehouse.raw.read(["students"])
    assert rows(students_df, "file_row_number v") == multiset(
        (1, '{"id":"a"}'), (5, ' {"id":"a"} '), (6, "{}")
    )
    assert set(
        rows(students_df, "filename tenant_code api_year pull_date pull_timestamp")
    ) == {(filename, "_no+rth %", 2024, date(2024, 1, 2), pull_time(1))}
    assert rows(warehouse.raw.tombstones(), "name") == multiset("students")
    assert rows(warehouse.raw.descriptors(), "name") == multiset("sexDescriptors")
    assert rows(warehouse.raw.rejects(), "file_row_number reason line") == multiset(
        (4, "bad_json", '{"id":')
    )


def test_rejected_files_are_quarantined_with_first_matching_reason(
    warehouse, inbox, endpoints
):
    expected_reasons = {
        inbox.put(
            "landing/north/2024/20240230T010000/students/1.jsonl", "{}"
        ): "bad_path",
        inbox.put(
            "landing/north/2024/20240101T240000/students/1.jsonl", "{}"
        ): "bad_path",
        inbox.put(
            "landing/north/24/20240101T010000/students/1.jsonl", "{}"
        ): "bad_path",
        inbox.put(
            "landing/north/2024/20240101T010000/lockers/1.jsonl.gz", "{}"
        ): "bad_path",
        inbox.put("readme.txt", "hello"): "bad_path",
        inbox.put(
            "landing/north/2024/20240101T010000/students/_1.jsonl", "{}"
        ): "bad_path",
        inbox.put("landing/north/.hidden/empty", ""): "bad_path",
        inbox.land("lockers", ""): "unknown_endpoint",
        inbox.land("Students", "{}"): "unknown_endpoint",
        inbox.land("bellSchedules", "{}"): "disabled",
        inbox.land("busRoutes_deletes", "{}"): "disabled",
        inbox.land("sexDescriptors_deletes", "{}"): "disabled",
    }
    for _ in range(2):
        load.load_inbox(warehouse.raw, inbox.location, endpoints)
    assert rows(warehouse.raw.rejects(), "filename reason") == multiset(
        *expected_reasons.items()
    )
    assert warehouse.raw.loaded().isEmpty()


def test_creates_empty_tables_for_required_resources_without_files(
    spark, warehouse, inbox, endpoints
):
    assert load.load_inbox(warehouse.raw, inbox.location, endpoints) is None
    expected_tables = [
        "_deletes",
        "_descriptors",
        "_rejects",
        "bell_schedules",
        "students",
    ]
    assert warehouse.raw.table_names() == expected_tables
    empty_df = spark.read.parquet(
        (warehouse.raw.location / "target_table=bell_schedules").uri
    )
    assert (
        empty_df.isEmpty()
        and empty_df.select(*ENVELOPE_SCHEMA.names).schema == ENVELOPE_SCHEMA
    )


def test_rerun_loads_only_new_files(warehouse, inbox, endpoints):
    filenames = [inbox.land("students", "{}\nbroken\n")]
    load.load_inbox(warehouse.raw, inbox.location, endpoints)
    assert load.load_inbox(warehouse.raw, inbox.location, endpoints) is None
    filenames += [
        inbox.land("students", "{}\n"),
        inbox.land("students", "{}\n", pull=0),
    ]
    load.load_inbox(warehouse.raw, inbox.location, endpoints)
    assert rows(warehouse.raw.loaded(), "filename") == multiset(*filenames)
    assert warehouse.raw.rejects().count() == 1


def test_rejected_file_loads_after_endpoint_is_enabled(
    warehouse, inbox, inputs, endpoints
):
    inbox.land("lockers", "{}\n")
    load.load_inbox(warehouse.raw, inbox.location, endpoints)
    inputs.endpoint("lockers")
    load.load_inbox(warehouse.raw, inbox.location, inputs.dataset().endpoints)
    assert rows(warehouse.raw.loaded(), "target_table") == multiset("lockers")


def test_interrupted_load_commits_no_rows(warehouse, inbox, endpoints, monkeypatch):
    inbox.land("students", "{}\n{}\n")
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Table, "publish", stop)
        load.load_inbox(warehouse.raw, inbox.location, endpoints)
    assert warehouse.raw.loaded().isEmpty()
    load.load_inbox(warehouse.raw, inbox.location, endpoints)
    assert rows(warehouse.raw.loaded(), "file_row_number") == multiset(1, 2)


@pytest.mark.parametrize("split_bytes", [1, 13, 1000, folders.SPLIT_BYTES])
def test_loaded_rows_are_independent_of_split_size(
    warehouse, inbox, endpoints, split_bytes
):
    lines = [
        "" if n % 7 == 0 else f'{{"n":{n},\r"é":"{"x" * (n % 50)}"}}'
        for n in range(2, 80)
    ]
    inbox.land("students", "\r\n".join(["\ufeff{}", *lines, "\r"]))
    inbox.land("students_deletes", "{}")
    load.load_inbox(warehouse.raw, inbox.location, endpoints, split_bytes=split_bytes)
    assert rows(warehouse.raw.read(["students"]), "file_row_number v") == multiset(
        *((line_number, line) for line_number, line in enumerate(lines, 2) if line)
    )
    assert rows(warehouse.raw.rejects(), "file_row_number line") == multiset(
        (1, "\ufeff{}"), (80, "\r")
    )
    assert warehouse.raw.tombstones().count() == 1


def test_already_loaded_and_rejected_files_are_not_opened(
    spark, warehouse, inbox, endpoints
):
    loaded_file = "landing/north/2024/20240102T020000/students/9.jsonl"
    archive_df = create_df(spark, "filename string, body string", [(loaded_file, "{}")])
    load.load_files(warehouse.raw, archive_df, endpoints)
    new_file = inbox.land("students", "{}")
    listing_df = create_df(
        spark,
        "filename string, size bigint",
        [(loaded_file, 2), (new_file, 2), ("not there", 2)],
    )
    load.load_listed_files(warehouse.raw, inbox.location, listing_df, endpoints)
    assert rows(warehouse.raw.loaded(), "filename") == multiset(loaded_file, new_file)


def test_concurrent_load_raises_write_conflict_and_succeeds_on_retry(
    warehouse, inbox, endpoints, monkeypatch
):
    first_file = inbox.land("students", "{}")
    original_append = Table.append
    other_inbox = Inbox(warehouse.spark, inbox.root.with_name("other inbox"))
    second_file = other_inbox.land("students", "{}", tenant="south")

    def append_after_concurrent_load(table, entries, **kwargs):
        monkeypatch.undo()
        load.load_inbox(warehouse.raw, other_inbox.location, endpoints)
        original_append(table, entries, **kwargs)

    monkeypatch.setattr(Table, "append", append_after_concurrent_load)
    with pytest.raises(WriteConflict):
        load.load_inbox(warehouse.raw, inbox.location, endpoints)
    assert rows(warehouse.raw.loaded(), "filename") == multiset(second_file)
    load.load_inbox(warehouse.raw, inbox.location, endpoints)
    assert rows(warehouse.raw.loaded(), "filename") == multiset(first_file, second_file)


def test_dev_load_is_isolated_from_production(warehouse, inbox, endpoints):
    dev_warehouse = Warehouse(warehouse.root, "dev")
    inbox.land("students", "{}")
    load.load_inbox(dev_warehouse.raw, inbox.location, endpoints)
    assert warehouse.root.names() == ["dev_raw"]
    assert (dev_warehouse.raw.loaded().count(), warehouse.raw.loaded().count()) == (
        1,
        0,
    )


def test_replaying_archived_deletes_is_idempotent(inputs, warehouse, endpoints):
    filename = "landing/north/2024/20240102T020000/students_deletes/1.jsonl"
    body = '{"id":"a"}\n{"id":"a"}\n{"id":7}\n{}\n'
    inputs.tables["landed_files"].append({"filename": filename, "body": body})
    for _ in range(2):
        result_df = inputs.run(ingestion.load_deletes, root=warehouse.root.uri)
    assert rows(result_df, "record_id tombstones last_deleted_at") == multiset(
        ("a", 2, pull_time(1))
    )


def test_newer_code_list_pull_overwrites_only_that_list(inputs, warehouse):
    def add_pull(name, pull_number, *codes):
        for code in codes:
            inputs.add(
                name,
                table="raw_descriptors",
                pull=pull_number,
                namespace="n",
                codeValue=code,
            )

    def load_and_clear_inputs():
        result_df = inputs.run(ingestion.load_descriptors, root=warehouse.root.uri)
        inputs.tables.clear()
        return rows(result_df, "code_value")

    add_pull("sexDescriptors", 1, "dropped", "stays")
    add_pull("raceDescriptors", 2, "other list")
    add_pull("gradeDescriptors", 1, "emptied")
    assert len(load_and_clear_inputs()) == 4
    add_pull("sexDescriptors", 2, "stays", "stays")
    add_pull("raceDescriptors", 1, "arrives too late")
    add_pull("gradeDescriptors", 2, None)
    assert load_and_clear_inputs() == multiset("stays", "other list")
    add_pull("gradeDescriptors", 1, "emptied")
    assert load_and_clear_inputs() == multiset("stays", "other list")
