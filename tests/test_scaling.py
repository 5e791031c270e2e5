"""Check query plan properties that matter for large tables and skewed keys."""

import re
from contextlib import contextmanager
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rollbook.functions.payload import project_records
from rollbook.grain import STUDENT_SCHOOL_KEY
from rollbook.operators.attendance import school_cards
from rollbook.operators.relational import (
    deduplicate_by_max,
    join_lookup,
    add_row_numbers,
    add_running_total,
)
from rollbook.operators.staging import stage_with_account
from rollbook.plans import build
from rollbook.plans.compare import count_changes
from rollbook.plans.models import open_models
from rollbook.queries import attendance, audits, students
from rollbook.runtime import materialize, new_scratch_folder
from rollbook.sources.resources import RESOURCES
from tests.support.school import enroll, add_school_calendar


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffled_columns(df) -> list[str]:
    """Return the input columns of each shuffle (Exchange) in the physical plan."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(df._jdf.queryExecution(), "formatted")
    return re.findall(r"\) Exchange\nInput .*", plan)


@contextmanager
def configured(spark, settings):
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def test_staging_parses_once_prunes_fields_and_limits_before_shuffle(spark, sample_dir):
    with configured(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_executed_plan(students.race_ethnicity(spark, sample_dir))
    assert (
        plan.count("parseJson") == 2
    ), "once for the copies and once for the tombstones"
    assert "races" in plan and "addresses" not in plan
    assert "EqualTo(name,studentEducationOrganizationAssociations)" in plan
    assert len(re.findall(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)) == 2


def test_raw_row_count_prunes_payload_column(spark, sample_dir):
    with configured(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_executed_plan(audits.load_audit(spark, sample_dir))
    assert "filename:string" in plan and "v:string" not in plan


def test_tenant_filter_is_pushed_down_to_scan(spark, sample_dir):
    with configured(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        assert "PushedFilters: [In(tenant_code" in get_executed_plan(
            audits.tenant_scope(spark, sample_dir)
        )


@pytest.mark.parametrize(
    "query",
    [
        attendance.daily_attendance,
        attendance.section_attendance,
        attendance.cumulative_attendance,
    ],
)
def test_no_shuffle_after_exploding_days(spark, sample_dir, query):
    downstream_plan, explode, _ = get_executed_plan(query(spark, sample_dir)).partition(
        "explode(days"
    )
    assert explode and "Exchange" not in downstream_plan


def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(spark):
    facts_df = spark.range(90_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = deduplicate_by_max(
        spark.range(90_000).selectExpr("id AS key", "-id AS n"), ["key"], ["n"]
    )
    low_thresholds = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with configured(spark, low_thresholds):
        joined = join_lookup(
            facts_df.withColumn("payload", F.sha2(F.hex("id"), 256)), lookup_df, ["key"]
        )
        assert joined.toArrow().num_rows == 90_000
        assert "skew=true" in get_executed_plan(joined)


def test_row_numbers_across_partitions_match_single_window(spark):
    df = spark.range(3000).selectExpr("id", "id % 3 = 0 AS key", "hash(id) AS value")
    window = Window.partitionBy("key").orderBy("id")
    expected = df.select(
        "id",
        F.row_number().over(window),
        F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.count("*").over(Window.partitionBy("key")),
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered = add_row_numbers(df, ["key"], ["id"], track_max="value")
    assert len(numbered.inputFiles()) > 4, "each group spans several blocks"
    actual = numbered.select("id", "position", "earlier_max", "group_size")
    assert sorted(actual.collect()) == sorted(expected.collect())


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_total_across_partitions_matches_single_window(spark, keys):
    df = spark.range(3000).selectExpr("id", "id % 3 = 0 AS key", "id % 7 AS value")
    window = (
        Window.partitionBy(*keys)
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = df.select("id", F.zeroifnull(F.sum("value").over(window)))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        actual = add_running_total(df, keys, ["id"], "value", "total")
    assert len(actual.inputFiles()) > 4, "each group spans several blocks"
    assert sorted(actual.select("id", "total").collect()) == sorted(expected.collect())


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_without_checkpoint_dir_raises_error():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_staging_shuffles_payload_fields_once(inputs, monkeypatch):
    monkeypatch.setattr("rollbook.operators.staging._COPIES_PER_TASK", 1, raising=False)
    for student in "ab":
        inputs.add("students", studentUniqueId=student)
    raw = inputs.dataset().raw
    deletes = project_records(raw.tombstones()).drop("v")
    shuffles = get_shuffled_columns(
        stage_with_account(raw.rows(), deletes, [RESOURCES["students"]])
    )
    assert sorted("first_name" in columns for columns in shuffles) == [False, True]


def test_daily_row_diff_is_exact_without_shuffling_each_day(spark):
    def make_daily_df(start, end, weight):
        key_exprs = ("'north' AS tenant_code", "2024 AS api_year", "'1' AS student_id")
        date_expr = "date_from_unix_date(INT(id)) AS calendar_date"
        return spark.range(start, end).selectExpr(
            *key_exprs, date_expr, f"DOUBLE({weight}) AS weight"
        )

    before = make_daily_df(-70, 130, "IF(id IN (5, 6), NULL, 0)")
    after = make_daily_df(
        -60, 150, "IF(id = 5, NULL, IF(id = 7, 1e-12, INT(id IN (-1, 63))))"
    )
    counts = count_changes(before, after, before.columns[:-1])
    assert counts.collect() == [("north", 2024, 200, 210, 20, 10, 3)]
    assert not any(
        "calendar_date" in columns for columns in get_shuffled_columns(counts)
    )


def test_prepartitioned_load_is_written_without_repartitioning(spark, warehouse):
    lines = spark.range(12, numPartitions=3).selectExpr(
        "id AS file_row_number", "IF(id % 2 = 0, 'grades', 'students') AS target_table"
    )
    warehouse.raw.append(lines, arranged=True)
    stored = warehouse.raw.loaded()
    assert sorted(stored.select(lines.columns).collect()) == lines.collect()
    assert len(stored.inputFiles()) == 6
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_daily_attendance_write_respects_per_task_row_limit(
    inputs, warehouse, monkeypatch
):
    monkeypatch.setattr(
        "rollbook.operators.attendance._DAYS_PER_TASK", 40, raising=False
    )
    add_school_calendar(inputs, range(1, 11))
    for student in range(40):
        enroll(inputs, str(student))
    options = build.BuildOptions(["daily_attendance"], full=False)
    build.build(warehouse, open_models(inputs.spark, inputs.write()), options=options)
    stored = warehouse.table("wh", "daily_attendance").read()
    rows_per_file = [
        row["count"] for row in stored.groupBy("_metadata.file_path").count().collect()
    ]
    assert sum(rows_per_file) == 400 and max(rows_per_file) <= 40


def test_attendance_events_are_shuffled_once(spark):
    def make_df(*columns):
        keys = (f"id % 2 AS {name}" for name in STUDENT_SCHOOL_KEY)
        dates_df = spark.range(4).selectExpr(
            "id", "date_from_unix_date(INT(id)) AS day"
        )
        return materialize(dates_df.selectExpr(*keys, *columns))

    code_exprs = (
        f"'x' AS {name}" for name in ("attendance_code", "namespace", "excusal_status")
    )
    attendance_df = school_cards(
        make_df("day AS entry_date", "day AS exit_date"),
        make_df("day AS calendar_date", "true AS is_school_day"),
        make_df("day AS event_date", "id AS hundredths", *code_exprs),
    )
    assert (
        sum("event_date" in columns for columns in get_shuffled_columns(attendance_df))
        == 1
    )
