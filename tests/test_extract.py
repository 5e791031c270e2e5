import json
import random
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark.sql import functions as F

from rollbook.grain import Scope
from rollbook.operators import records
from rollbook.plans import extract
from rollbook.plans.extract import ExtractOptions
from rollbook.plans.models import Models
from rollbook.plans.retention import purge_expired
from rollbook.plans.stage import stage_resources
from rollbook.queries import ingestion
from rollbook.sources import api
from rollbook.sources.http import Connection, HttpTransport, Response
from rollbook.sources.raw import RawStore
from tests.support.inputs import Stop, multiset, pull_time, rows, stop


@pytest.fixture
def source(inputs):
    inputs.endpoint("grades", page_size=2)
    inputs.endpoint("students", fetch_deletes=None)
    inputs.endpoint("lockers", enabled=False)
    inputs.endpoint("sexDescriptors")
    for version in range(1, 6):
        inputs.change(version, "grades", f'{{"id":"{version}"}}')
    inputs.change(6, "grades", '{"id":"1"}', is_delete=True)
    # Synthetic malformed document.
    inputs.change(7, "students", "not\njson")
    inputs.change(8, "students", '{"id":"1"}', is_delete=True)
    inputs.change(9, "lockers", '{"id":"1"}')
    inputs.change(10, "sexDescriptors", "{}")
    inputs.change(1, "grades", '{"id":"1"}', tenant="south")
    return inputs


ALL_CHANGES = multiset(*(("north", version) for version in range(1, 8)), ("south", 1))


def run(source, warehouse, **options):
    return source.run(
        ingestion.extract_load_resources,
        root=warehouse.root.uri,
        options=ExtractOptions(**options),
    )


def stored(warehouse):
    return rows(warehouse.raw.loaded(), "tenant_code change_version")


def test_extracts_only_changes_above_last_successful_watermark(source, warehouse):
    source.logged_run("grades", max_version=3)
    source.logged_run("grades", max_version=2)
    source.logged_run("grades", "failed", max_version=5)
    columns = (
        "tenant_code target_table previous_version rows_loaded min_version max_version"
    )
    assert rows(run(source, warehouse), columns) == multiset(
        ("north", "grades", 3, 2, 4, 5),
        ("north", "_deletes", None, 1, 6, 6),
        ("north", "students", None, 1, 7, 7),
        ("south", "grades", None, 1, 1, 1),
    )
    assert rows(warehouse.raw.read(["students"]), "v") == multiset("not\njson")
    assert run(source, warehouse).isEmpty()
    source.change(11, "grades", "{}")
    assert rows(run(source, warehouse), columns) == multiset(
        ("north", "grades", 5, 1, 11, 11)
    )


def test_restart_after_crash_before_load_loses_no_data(source, warehouse, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(RawStore, "append", stop)
        run(source, warehouse)
    assert not warehouse.load_log.exists()
    run(source, warehouse)
    assert stored(warehouse) == ALL_CHANGES


def test_restart_after_crash_before_ledger_update_adds_no_duplicates(
    source, warehouse, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(extract, "advance_ledger", lambda warehouse: None)
        run(source, warehouse)
    assert run(source, warehouse).isEmpty()
    assert stored(warehouse) == ALL_CHANGES


def test_purging_run_log_does_not_reload_unchanged_feeds(source, warehouse):
    run(source, warehouse)
    purge_expired(warehouse.load_log, as_of=pull_time(36_500))
    assert warehouse.load_log.read().isEmpty()
    assert run(source, warehouse).isEmpty()


def test_options_filter_scopes_ignore_versions_and_include_code_lists(
    source, warehouse
):
    run(source, warehouse, scopes=[Scope("south", 2024)])
    assert stored(warehouse) == multiset(("south", 1))
    run(source, warehouse, use_change_versions=False, include_code_lists=True)
    assert stored(warehouse) == ALL_CHANGES + multiset(("south", 1), ("north", 10))


def test_snapshot_has_each_active_record_on_exactly_one_page(source):
    columns = "tenant_code page_number page_offset row_count first_version last_version"
    assert rows(source.run(ingestion.read_api_pages), columns) == multiset(
        ("north", 1, 0, 2, 2, 3), ("north", 2, 2, 2, 4, 5), ("south", 1, 0, 1, 1, 1)
    )
    in_range_df = source.run(ingestion.read_api_pages, after_version=1, up_to_version=4)
    assert rows(in_range_df, columns) == multiset(
        ("north", 1, 0, 2, 2, 3), ("north", 2, 2, 1, 4, 4)
    )


def test_max_requests_limits_tasks_per_source(inputs):
    class PartitionTaggingTransport(api.ChangeLogTransport):
        def fetch(self, pages):
            return pages.withColumn("task", F.spark_partition_id())

    inputs.endpoint("grades", page_size=1)
    for version in range(200):
        inputs.change(version, "grades", "{}")
    dataset = inputs.dataset()
    transport = PartitionTaggingTransport(dataset.api_changes)
    feeds = api.list_feeds(transport.scopes(), dataset.endpoints)
    tasks = rows(
        api.fetch_documents(
            transport, api.fetch_feed_counts(transport, feeds), max_requests=2
        ),
        "task",
    )
    assert tasks.total() == 200 and len(tasks) <= 2


def make_fake_api(breaks_at=None):
    """Return a fake API request handler that issues dummy tokens. The first token expires
    immediately, and every data request fails once with a 503 before it succeeds."""
    tokens, rejected_urls = [], set()

    def send(request):
        url = urlsplit(request.full_url)
        if url.hostname == "down.invalid":
            raise TimeoutError("no answer")
        if breaks_at and breaks_at in request.full_url:
            return Response(403, {}, b"")
        if url.path == "/token":
            tokens.append(f"token-{len(tokens)}")
            return Response(200, {}, json.dumps({"access_token": tokens[-1]}).encode())
        if request.get_header("Authorization") == "Bearer token-0":
            return Response(401, {}, b"")
        if url.path == "/versions":
            return Response(200, {}, b'{"newestChangeVersion": 7}')
        if url not in rejected_urls:
            rejected_urls.add(url)
            return Response(503, {}, b"")
        params = {
            key: int(value) for key, value in parse_qsl(url.query) if value.isdigit()
        }
        versions = {
            "/data/core/grades": [1, 2, 3, 4, 5, 9],
            "/data/core/grades/deletes": [6],
        }
        low = params.get("minChangeVersion", 0)
        high = params["maxChangeVersion"]
        documents = [{"id": f"é{n}"} for n in versions[url.path] if low <= n <= high]
        page = documents[params.get("offset", 0) :][: params["limit"]]
        body = json.dumps(page, ensure_ascii=False).encode()
        return Response(200, {"Total-Count": str(len(documents))}, body)

    return send


def make_http_transport(spark, send, tenants=("north",)):
    def make_connection(tenant):
        # The fake API does not validate credentials, so any environment variable that is set works.
        urls = (
            f"https://{tenant}.invalid/{path}" for path in ("data", "token", "versions")
        )
        return Connection(
            *urls, "PATH", "PATH", data_model_version="5.0", first_wait_seconds=0
        )

    return HttpTransport(
        spark, {Scope(t, 2024): make_connection(t) for t in tenants}, send
    )


def test_http_extract_paginates_retries_and_stops_at_pinned_version(
    spark, inputs, warehouse
):
    inputs.endpoint("grades", page_size=2)
    endpoints = inputs.dataset().endpoints
    transport = make_http_transport(spark, make_fake_api())
    extract.extract(warehouse, transport, endpoints)
    assert rows(warehouse.raw.loaded(), "target_table v") == multiset(
        *(("grades", f'{{"id": "é{n}"}}') for n in range(1, 6)),
        ("_deletes", '{"id": "é6"}'),
    )
    assert extract.extract(warehouse, transport, endpoints).isEmpty()


def test_concurrent_source_updates_do_not_skip_unchanged_records(spark, inputs):
    offsets_read = []

    def send(request):
        """Simulate updates that move records 0-2 out of the version range during pagination."""
        url = urlsplit(request.full_url)
        if not url.query:
            return Response(
                200, {}, b'{"access_token": "made-up", "newestChangeVersion": 9}'
            )
        offset, limit = (
            int(dict(parse_qsl(url.query))[key]) for key in ("offset", "limit")
        )
        offsets_read.append(offset)
        documents = list(range(3 if any(offsets_read) else 0, 8))
        page = json.dumps(documents[offset : offset + limit]).encode()
        return Response(200, {"Total-Count": str(len(documents))}, page)

    inputs.endpoint("grades", page_size=2, fetch_deletes=False)
    transport = make_http_transport(spark, send)
    feeds = api.list_feeds(transport.scopes(), inputs.dataset().endpoints)
    fetched_df = api.fetch_documents(transport, api.fetch_feed_counts(transport, feeds))
    assert set(rows(fetched_df, "v")) >= {(str(record),) for record in range(3, 8)}


def test_unreachable_source_is_logged_and_does_not_block_others(
    spark, inputs, warehouse
):
    inputs.endpoint("grades", fetch_deletes=False)
    transport = make_http_transport(spark, make_fake_api(), tenants=("north", "down"))
    with pytest.raises(extract.SourceError, match="no answer"):
        extract.extract(warehouse, transport, inputs.dataset().endpoints)
    assert rows(warehouse.raw.loaded(), "tenant_code data_model_version") == {
        ("north", "5.0"): 5
    }
    assert rows(
        warehouse.load_log.read(), "tenant_code status max_version"
    ) == multiset(("north", "success", 7), ("down", "failed", None))


def test_partial_feed_failure_is_isolated_and_recovers_on_next_run(
    spark, inputs, warehouse
):
    inputs.endpoint("grades", page_size=2)
    endpoints = inputs.dataset().endpoints
    tenants = ("north", "south")
    second_page_url = "south.invalid/data/core/grades?offset=2"
    failing_transport = make_http_transport(
        spark, make_fake_api(breaks_at=second_page_url), tenants
    )
    with pytest.raises(extract.SourceError, match="1 feeds .* status 403"):
        extract.extract(warehouse, failing_transport, endpoints)
    expected_counts = {
        ("north", "grades"): 5,
        ("north", "_deletes"): 1,
        ("south", "_deletes"): 1,
    }
    assert rows(warehouse.raw.loaded(), "tenant_code target_table") == expected_counts
    failed_df = warehouse.load_log.read().where("status = 'failed'")
    assert rows(failed_df, "tenant_code is_delete max_version") == multiset(
        ("south", False, None)
    )

    retry_df = extract.extract(
        warehouse, make_http_transport(spark, make_fake_api(), tenants), endpoints
    )
    assert rows(retry_df, "tenant_code previous_version rows_loaded") == multiset(
        ("south", None, 5)
    )


def test_fetched_documents_are_preserved_verbatim(spark, inputs):
    documents = ['{"id":"a", "id": "b"}', '{"n": 1.10, "s": "],"}']

    def send(request):
        if "?" not in request.full_url:
            return Response(
                200, {}, b'{"access_token": "made-up", "newestChangeVersion": 9}'
            )
        return Response(
            200, {"Total-Count": "2"}, f"[ {' ,\n'.join(documents)}]".encode()
        )

    inputs.endpoint("grades", fetch_deletes=False)
    transport = make_http_transport(spark, send)
    feeds = api.list_feeds(transport.scopes(), inputs.dataset().endpoints)
    assert rows(
        api.fetch_documents(transport, api.fetch_feed_counts(transport, feeds)), "v"
    ) == multiset(*documents)


def test_staging_after_extracts_matches_current_source_state(inputs, warehouse):
    rng, source_state = random.Random(3), {}
    for version in range(200):
        record_id = str(rng.randrange(40))
        is_delete = rng.random() < 0.3
        document = {
            "id": record_id,
            "studentUniqueId": record_id,
            "firstName": str(version),
        }
        inputs.change(version, "students", json.dumps(document), is_delete)
        source_state[record_id] = None if is_delete else (record_id, str(version))
    expected = multiset(*filter(None, source_state.values()))

    # Deletes first arrive one pull after the upserts, then both arrive in the same pull.
    for fetch_deletes, use_change_versions in [
        (False, True),
        (True, True),
        (True, False),
    ]:
        inputs.tables.pop("endpoints", None)
        inputs.endpoint("students", fetch_deletes=fetch_deletes)
        run(inputs, warehouse, use_change_versions=use_change_versions)
        if fetch_deletes:
            models = Models(inputs.spark, warehouse.raw, inputs.dataset().rules)
            stage_resources(warehouse, models, ["students"])
            for staged_df in (
                models.staged("students"),
                warehouse.staging_table("students").read(),
            ):
                assert rows(staged_df, "student_id first_name") == expected
    latest_df = records.get_latest_version(
        warehouse.raw.rows(), warehouse.raw.tombstones()
    )
    assert latest_df.where("NOT is_deleted").count() == len(expected)


def test_ledger_tracks_running_max_version_across_days(inputs):
    for start_day, version in [(1, 10), (2, 30), (2, 20), (9, 25), (9, 40)]:
        inputs.logged_run(
            "grades", started_at=pull_time(start_day), max_version=version
        )
    inputs.logged_run("grades", "failed", started_at=pull_time(3), max_version=99)
    inputs.logged_run("grades", max_version=99)
    ledger_df = inputs.run(ingestion.change_version_ledger)
    assert rows(
        ledger_df, "pull_number from_version max_version went_back is_latest"
    ) == multiset(
        (1, None, 10, False, False),
        (2, 10, 30, False, False),
        (3, 30, 20, True, False),
        (4, 30, 25, True, False),
        (5, 30, 40, False, True),
    )
