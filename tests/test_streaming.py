"""Check that each stream matches the batch result regardless of arrival order or restarts."""

import itertools
import os
from contextlib import contextmanager
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from rollbook import cli
from rollbook.sources.location import Location
from rollbook.sources.schemas import ENVELOPE_SCHEMA, LOAD_LOG_SCHEMA
from rollbook.sources.table import Table
from rollbook.streaming import landing, load_health, records
from rollbook.streaming.base import StreamOptions
from tests.support.inputs import Stop, multiset, day, pull_time, rows, write_parquet
from tests.support.school import mark, add_school_calendar


@pytest.fixture
def options(warehouse):
    return StreamOptions(warehouse.root / "checkpoint")


@pytest.fixture
def deliver(spark, inputs, tmp_path):
    """Return a function that flushes a table's rows to a new file and returns its directory."""
    file_counter = itertools.count()

    def flush_rows(table, schema=ENVELOPE_SCHEMA):
        path = tmp_path / table / f"{next(file_counter)}.parquet"
        write_parquet(path, schema, inputs.tables.pop(table, []))
        return Location(spark, path.parent)

    return flush_rows


@contextmanager
def stopped_after_first_write(monkeypatch):
    """Fail the micro-batch after its first table is published, before the checkpoint commits."""
    original_publish = Table.publish

    def publish_and_fail(table, version):
        original_publish(table, version)
        raise Stop

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        patch.setattr(Table, "publish", publish_and_fail)
        yield


def test_landed_files_load_exactly_once_despite_replay_and_late_arrival(
    inputs, inbox, warehouse, options, monkeypatch
):
    inputs.endpoint("students")
    endpoints = inputs.dataset().endpoints

    def run_stream():
        landing.stream_inbox(
            warehouse.raw, inbox.location, endpoints, options
        ).awaitTermination()

    first_file = inbox.land("students", "{}\n\n{}\n[]\n")
    with stopped_after_first_write(monkeypatch):
        run_stream()
    late_file = inbox.land("students", "{}", tenant=".dotted")
    os.utime(inbox.root / late_file, (10**9, 10**9))
    invalid_file = inbox.put("stray.txt", "{}")
    run_stream()
    run_stream()
    assert rows(warehouse.raw.loaded(), "filename file_row_number") == multiset(
        (first_file, 1), (first_file, 3), (late_file, 1)
    )
    assert rows(warehouse.raw.rejects(), "filename") == multiset(
        first_file, invalid_file
    )


def test_current_records_use_pull_order_not_arrival_order(
    inputs, deliver, warehouse, options, monkeypatch
):
    table = warehouse.scoped_table("build", "current")

    def run_stream():
        streams = (
            records.read_raw_stream(deliver(t), options)
            for t in ("raw_students", "raw_deletes")
        )
        records.stream_current_records(table, *streams, options).awaitTermination()
        return rows(records.read_current_documents(table), "record_id pull_timestamp")

    inputs.delete("students", "deleted", pull=5)
    inputs.delete("students", "revived", pull=5)
    inputs.add("students", id="updated", pull=5)
    assert run_stream() == multiset(("updated", pull_time(5)))
    for record_id, pull in {"deleted": 5, "revived": 6, "updated": 4}.items():
        inputs.add("students", id=record_id, pull=pull)
    with stopped_after_first_write(monkeypatch):
        run_stream()
    assert run_stream() == multiset(
        ("updated", pull_time(5)), ("revived", pull_time(6))
    )


def test_updates_and_deletes_retract_absences(
    inputs, deliver, warehouse, options, monkeypatch
):
    add_school_calendar(inputs, [])
    rules = inputs.dataset().rules["attendance_events"]

    def run_stream():
        source_dirs = map(deliver, ("raw_attendance", "raw_deletes"))
        streams = (
            records.read_raw_stream(source_dir, options) for source_dir in source_dirs
        )
        query = records.stream_absence_totals(
            warehouse, *streams, rules, options, alert_days=2
        )
        query.awaitTermination()
        totals = records.get_absence_totals_table(warehouse).read()
        return rows(totals, "tenant_code days_absent last_absent_date needs_alert")

    mark(inputs, "1", 1)
    mark(inputs, "1", 1, "Tenth")
    mark(inputs, "1", 2, id="corrected")
    mark(inputs, "1", 3, id="deleted", tenant="south")
    assert run_stream() == multiset(
        ("north", 2, day(2), True), ("south", 1, day(3), False)
    )
    mark(inputs, "1", 2, "Late", id="corrected", pull=2)
    inputs.delete("studentSchoolAttendanceEvents", "deleted", tenant="south", pull=2)
    with stopped_after_first_write(monkeypatch):
        run_stream()
    assert run_stream() == multiset(("north", 1, day(1), False))
    mark(inputs, "mistaken", 4, id="moved")
    assert run_stream() == multiset(
        ("north", 1, day(1), False), ("north", 1, day(4), False)
    )
    mark(inputs, "1", 4, id="moved", pull=2)
    assert run_stream() == multiset(("north", 2, day(4), True))


def test_load_health_counts_runs_once_by_utc_day(
    inputs, deliver, warehouse, options, monkeypatch
):
    table = warehouse.table("audit", "health")
    start_time = pull_time(1)

    def run_stream():
        source_dir = deliver("load_log", LOAD_LOG_SCHEMA)
        load_health.stream_daily_health(table, source_dir, options).awaitTermination()

    inputs.logged_run(
        "grades", started_at=start_time, finished_at=start_time + timedelta(hours=6)
    )
    inputs.logged_run("grades", "running", started_at=pull_time(400))
    with stopped_after_first_write(monkeypatch):
        run_stream()
    inputs.logged_run(
        "grades", "failed", started_at=start_time, finished_at=pull_time(2)
    )
    inputs.logged_run("grades", "failed")
    run_stream()
    assert rows(
        table.read(), "window_start runs failed_runs overlong_runs unfinished_runs"
    ) == multiset(
        (start_time.replace(hour=0), 2, 1, 1, 0),
        (pull_time(400).replace(hour=0), 1, 0, 0, 1),
    )


@pytest.mark.parametrize(
    ("job", "layer"),
    [("current_records", "build"), ("absence_totals", "wh"), ("load_health", "audit")],
)
def test_each_stream_runs_from_cli(inputs, warehouse, tmp_path, job, layer):
    source_dir = tmp_path / "arrivals"
    add_school_calendar(inputs, [])
    if job == "load_health":
        log_entry = inputs.logged_run("grades", started_at=pull_time(1))
        write_parquet(source_dir / "1.parquet", LOAD_LOG_SCHEMA, [log_entry])
    else:
        write_parquet(
            source_dir / "copies/1.parquet", ENVELOPE_SCHEMA, [mark(inputs, "1", 1)]
        )
        (source_dir / "tombstones").mkdir()
    path_args = ["--data", inputs.write(), "--warehouse", warehouse.root.uri]
    cli.main(["stream", job, "--arrivals", str(source_dir), *path_args])
    assert warehouse.table(layer, job).read().count() == 1
