"""Tests for warehouse builds, incremental refreshes and the CLI."""

from dataclasses import replace
from pathlib import Path
from threading import Event

import pytest

from rollbook import cli
from rollbook.grain import Scope
from rollbook.operators import staging
from rollbook.plans import build, compare, refresh, release
from rollbook.plans.catalog import MODELS
from rollbook.plans.load import (
    load_inbox,
    load_rules,
    get_rule_report_table,
    get_stored_rules,
)
from rollbook.plans.models import Models, open_models
from rollbook.plans.shared import SharedResultCache
from rollbook.queries import enrollment
from rollbook.settings import DEFAULTS, FeatureFlags
from rollbook.sources.dataset import Dataset, Warehouse
from rollbook.sources.location import Location
from rollbook.sources.resources import PROGRAM_FAMILIES
from rollbook.sources.sql_models import SqlModel, read_sql_models
from rollbook.sources.table import ScopedTable
from tests.support.inputs import Stop, multiset, day, create_df, rows, stop
from tests.support.school import enroll, mark, add_school_calendar


def write_inputs_to_inbox(inputs, inbox, pull):
    """Move the raw rows accumulated in ``inputs`` to inbox files, one per endpoint and tenant."""
    lines_by_file = {}
    for table in [name for name in inputs.tables if name.startswith("raw_")]:
        for row in inputs.tables.pop(table):
            endpoint = row["name"] + ("_deletes" if table == "raw_deletes" else "")
            lines_by_file.setdefault((endpoint, row["tenant_code"]), []).append(
                row["v"]
            )
    for (endpoint, tenant), lines in lines_by_file.items():
        inbox.land(endpoint, "\n".join(lines), pull, tenant)


def test_model_failure_skips_downstream_models_and_is_audited(
    inputs, warehouse, monkeypatch
):
    add_school_calendar(inputs, [1])
    enroll(inputs, "1")
    original = Models.school_days.func
    monkeypatch.setattr(
        Models, "school_days", property(lambda m: original(m).union(original(m)))
    )
    monkeypatch.setattr(
        Models, "org_hierarchy", property(lambda m: original(m).select("missing"))
    )
    settings = replace(
        DEFAULTS, switches=FeatureFlags(disabled_domains=("discipline",))
    )

    with pytest.raises(build.BuildError, match="1 repeated keys"):
        models = open_models(inputs.spark, inputs.write(), settings)
        sql_model = SqlModel(
            "own", ("n",), "SELECT count(*) AS n FROM {wh.org_hierarchy}"
        )
        build.build(warehouse, models, [sql_model])

    audit = {
        row.model: row
        for row in warehouse.table("audit", "model_runs").read().collect()
    }
    assert set(audit) == {*MODELS, "own"} - {"classify_actions"}
    assert {
        name: row.status for name, row in audit.items() if row.status != "success"
    } == {
        "school_days": "failed",
        "org_hierarchy": "failed",
        "daily_attendance": "skipped",
        "chronic_absence": "skipped",
        "own": "skipped",
    }
    assert audit["valid_enrollments"].row_count == 1
    assert not warehouse.table("build", "school_days").exists()


def test_slow_model_does_not_block_independent_models(inputs, warehouse, monkeypatch):
    add_school_calendar(inputs, [1])
    enroll(inputs, "1")
    original_hierarchy = Models.org_hierarchy.func
    original_absence = Models.chronic_absence.func
    absence_started = Event()

    def wait_and_build_hierarchy(models):
        assert absence_started.wait(timeout=300)
        return original_hierarchy(models)

    def signal_and_build_absence(models):
        absence_started.set()
        return original_absence(models)

    monkeypatch.setattr(Models, "org_hierarchy", property(wait_and_build_hierarchy))
    monkeypatch.setattr(Models, "chronic_absence", property(signal_and_build_absence))
    options = build.BuildOptions(["org_hierarchy", "chronic_absence"])
    runs = build.build(
        warehouse, open_models(inputs.spark, inputs.write()), options=options
    )
    assert [run.status for run in runs] == ["success"] * 4


def test_dev_rebuild_overwrites_tables_without_audit_log(inputs, warehouse):
    dev_warehouse = Warehouse(warehouse.root, "dev")
    table = dev_warehouse.table("wh", "daily_attendance")
    table.overwrite(inputs.spark.range(5))
    add_school_calendar(inputs, [1, 2])
    enroll(inputs, "1")
    build.build(dev_warehouse, open_models(inputs.spark, inputs.write()))
    assert rows(table.read(), "student_id") == multiset("1", "1")
    assert all(layer.startswith("dev_") for layer in warehouse.root.names())
    assert not dev_warehouse.table("audit", "model_runs").exists()


def test_custom_sql_models_can_depend_on_builtin_models(spark, inputs, warehouse):
    add_school_calendar(inputs, [1])
    for student in "abc":
        enroll(inputs, student)
    for staff in "xy":
        inputs.add("staffSchoolAssociations", staff=staff, school=1)
    sql_models = read_sql_models(
        Location(spark, Path(__file__).parent.parent / "examples/models")
    )
    options = build.BuildOptions(["school_staffing"])
    build.build(warehouse, open_models(spark, inputs.write()), sql_models, options)
    assert rows(
        warehouse.table("wh", "school_staffing").read(), "students_per_staff"
    ) == multiset(1.5)


@pytest.mark.parametrize("name", MODELS)
def test_model_declares_exactly_the_resources_it_reads(inputs, name):
    dataset, resources_read = inputs.dataset(), set()
    getattr(
        Models(
            inputs.spark, dataset.raw, dataset.rules, staging_table=resources_read.add
        ),
        name,
    )
    assert resources_read == MODELS[name].all_resources()


def test_refresh_recomputes_only_changed_scopes_and_matches_full_rebuild(
    inputs, warehouse
):
    table = warehouse.scoped_table("build", "valid_enrollments")

    def refresh_and_verify(settings=DEFAULTS, **options):
        models = open_models(inputs.spark, inputs.write(), settings)
        scopes = refresh.refresh_changed(
            warehouse, models, "valid_enrollments", **options
        )
        assert sorted(table.read().collect()) == sorted(
            models.valid_enrollments.collect()
        )
        return [scope.tenant_code for scope in scopes]

    for tenant in ("emptied", "late", "quiet"):
        enroll(
            inputs,
            "1",
            id="a",
            tenant=tenant,
            pull=5,
            exitWithdrawTypeDescriptor="Moved",
        )
    refresh_and_verify()
    unchanged_files = table.read_scopes([Scope("quiet", 2024)]).inputFiles()

    inputs.delete("studentSchoolAssociations", "a", tenant="emptied", pull=6)
    enroll(inputs, "2", tenant="late", pull=1)
    enroll(inputs, "1", tenant="new", pull=6)
    mark(inputs, "1", 1, tenant="quiet", pull=6)
    assert refresh_and_verify() == ["emptied", "late", "new"]
    assert table.read_scopes([Scope("quiet", 2024)]).inputFiles() == unchanged_files

    folders = table.location.names()
    assert refresh_and_verify() == [] and table.location.names() == folders
    assert len(refresh_and_verify(full=True)) == 4
    assert (
        len(refresh_and_verify(replace(DEFAULTS, voiding_withdraw_codes=("Moved",))))
        == 4
    )


def test_nightly_run_recovers_from_failure_between_load_and_build(
    inputs, inbox, warehouse, monkeypatch
):
    for name in (
        "calendarDates",
        "studentSchoolAssociations",
        "studentSchoolAttendanceEvents",
    ):
        inputs.endpoint(name)
    for tenant in ("north", "south"):
        add_school_calendar(inputs, [1, 2], tenant=tenant)
        enroll(inputs, "1", tenant=tenant)
    enroll(inputs, "leaves", id="leaves")
    mark(inputs, "1", 1, id="event")
    write_inputs_to_inbox(inputs, inbox, pull=5)
    dataset = inputs.dataset()
    table = warehouse.table("wh", "chronic_absence")

    def run_nightly_job():
        options = build.BuildOptions(["chronic_absence"], full=False)
        runs = refresh.run_nightly(
            warehouse, inbox.location, dataset.endpoints, dataset.rules, options=options
        )
        return runs[-1].scopes

    run_nightly_job()
    mark(inputs, "1", 1, "Late", id="event")
    write_inputs_to_inbox(inputs, inbox, pull=4)
    mark(inputs, "1", 2)
    inputs.delete("studentSchoolAssociations", "leaves")
    write_inputs_to_inbox(inputs, inbox, pull=6)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(ScopedTable, "with_other_scopes", stop)
        run_nightly_job()
    assert table.read().count() == 3

    assert run_nightly_job() == [Scope("north", 2024)]
    assert rows(table.read(), "tenant_code days_absent") == multiset(
        ("north", 2), ("south", 0)
    )
    assert not run_nightly_job()


def test_nightly_run_continues_incrementally_from_full_build(inputs, inbox, warehouse):
    resources = (
        "calendarDates",
        "studentSchoolAssociations",
        "studentSchoolAttendanceEvents",
    )
    for name in (*resources, "gradeLevelDescriptors"):
        inputs.endpoint(name)
    for tenant in ("north", "south"):
        add_school_calendar(inputs, [1, 2], tenant=tenant)
        enroll(inputs, "1", tenant=tenant, entryGradeLevelDescriptor="1")
    write_inputs_to_inbox(inputs, inbox, pull=1)
    dataset = inputs.dataset()
    sql_models = [
        SqlModel("doubled", ("n",), "SELECT 2 * n AS n FROM {wh.missed}"),
        SqlModel(
            "missed", ("n",), "SELECT sum(days_absent) AS n FROM {wh.chronic_absence}"
        ),
    ]

    def run_nightly_job():
        sources = (inbox.location, dataset.endpoints, dataset.rules)
        runs = refresh.run_nightly(warehouse, *sources, sql_models=sql_models)
        return {
            r.model: [s.tenant_code for s in r.scopes]
            for r in runs
            if r.status != "unchanged"
        }

    load_inbox(warehouse.raw, inbox.location, dataset.endpoints)
    initial_runs = build.build(
        warehouse, Models(inputs.spark, warehouse.raw, dataset.rules), sql_models
    )
    files = set(Path(warehouse.root.uri).rglob("*"))
    assert run_nightly_job() == {} and set(Path(warehouse.root.uri).rglob("*")) == files

    mark(inputs, "1", 2)
    descriptor = {
        "namespace": "uri://core.example/Grade",
        "codeValue": "1",
        "shortDescription": "First",
    }
    inputs.add(
        "gradeLevelDescriptors", table="raw_descriptors", tenant="south", **descriptor
    )
    write_inputs_to_inbox(inputs, inbox, pull=2)
    expected = dict.fromkeys(["daily_attendance", "chronic_absence"], ["north"])
    expected |= dict.fromkeys(["code_lists", "resolve_descriptors"], ["south"])
    assert run_nightly_job() == expected | {"missed": [], "doubled": []}
    assert rows(warehouse.table("wh", "doubled").read(), "n") == multiset(2)
    resolved_df = warehouse.table("wh", "resolve_descriptors").read()
    assert rows(
        resolved_df.dropna(subset="grade_description"), "tenant_code"
    ) == multiset("south")
    assert (
        warehouse.table("audit", "model_runs").read().count() == len(initial_runs) + 6
    )


@pytest.mark.parametrize(
    ("reads", "complaint"),
    [("wh.nowhere", "unknown table wh.nowhere"), ("wh.b", "cycle")],
)
def test_build_rejects_unknown_references_and_cycles(
    inputs, warehouse, reads, complaint
):
    sql_models = [
        SqlModel("a", ("n",), f"FROM {{{reads}}}"),
        SqlModel("b", ("n",), "FROM {wh.a}"),
    ]
    with pytest.raises(ValueError, match=complaint):
        build.build(warehouse, open_models(inputs.spark, inputs.write()), sql_models)
    assert not warehouse.root.exists()


def test_release_is_published_atomically(inputs, warehouse, monkeypatch):
    table_names = [("build", "valid_enrollments"), ("wh", "schools")]
    options = build.BuildOptions(["schools"], full=False, as_release=True)
    original_create = Location.create

    def build_release(select_list):
        statement = f"SELECT {select_list} FROM {{build.valid_enrollments}}"
        sql_model = SqlModel("schools", ("school_id",), statement)
        build.build(
            warehouse, open_models(inputs.spark, inputs.write()), [sql_model], options
        )

    def get_published_state():
        tables = [warehouse.table(*name) for name in table_names]
        return [(table.notes()["release"], table.read().count()) for table in tables]

    def fail_on_release_commit(file, content):
        return (
            stop() if file.parent.name == "releases" else original_create(file, content)
        )

    enroll(inputs, "1")
    build_release("school_id")
    first_release = release.get_latest_release(warehouse)
    enroll(inputs, "2")
    with pytest.raises(build.BuildError):
        build_release("school_id")
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Location, "create", fail_on_release_commit)
        build_release("DISTINCT school_id")
    assert get_published_state() == [(1, 1), (1, 1)]
    build_release("DISTINCT school_id")
    assert (
        get_published_state() == [(4, 2), (4, 1)]
        and first_release["valid_enrollments"].read().count() == 1
    )


def test_rule_file_overrides_affect_only_their_own_environment(inputs, warehouse):
    add_school_calendar(inputs, range(1, 11))
    enroll(inputs, "1")
    mark(inputs, "1", 1)
    inputs.add(
        "grades", student="1", section="s", periodSequence=1, letterGradeEarned="A+"
    )
    data_dir = Path(inputs.write())
    (data_dir / "rc_rules").mkdir()
    (data_dir / "rc_rules/letter_grades.csv").write_text(
        "header\nA+,4.3,false,false,1\nb,x,,,\n"
    )
    (data_dir / "rc_rules/absentee_categories.csv").write_text(
        "header\nabsentee_category,0,99,7,,\n"
    )
    candidate = Warehouse(warehouse.root, "rc")
    for target in (warehouse, candidate):
        dataset = Dataset(inputs.spark, str(data_dir), target.environment)
        models = Models(inputs.spark, dataset.raw, dataset.rules)
        build.build(
            target, models, options=build.BuildOptions(compare.RULE_DEPENDENT_MEASURES)
        )
    impact_df = compare.compute_rule_impact(warehouse, candidate)
    assert rows(
        impact_df, "school_id measure production_value candidate_value"
    ) == multiset((None, "gpa", 4.0, 4.3), (1, "level_numeric", 3, 7))
    rejected_df = get_rule_report_table(candidate).read().where("status != 'loaded'")
    assert rows(rejected_df, "rule_table line_number status") == multiset(
        ("letter_grades", 3, "bad_value")
    )


def test_cli_runs_end_to_end_from_inbox_to_report(
    spark, inputs, inbox, tmp_path, capsys
):
    data_dir = tmp_path / "deployment"

    def run_cli(*args):
        cli.main([*args, "--data", str(data_dir)])
        return capsys.readouterr().out

    def get_input_layers():
        files = enrollment.valid_enrollments(spark, str(data_dir)).inputFiles()
        return {file.partition("/deployment/")[2].partition("/")[0] for file in files}

    assert "rules/grade_levels.csv" in run_cli("init")
    assert run_cli("init") == ""
    enroll(inputs, "first student")
    write_inputs_to_inbox(inputs, inbox, pull=1)
    assert "completed load 1" in run_cli("load", "--inbox", str(inbox.root))
    assert get_input_layers() == {"raw"}
    assert "studentSchoolAssociations" in run_cli("stage", "studentSchoolAssociations")
    assert get_input_layers() == {"stage"}
    assert "first student" in run_cli("query", "valid_enrollments")

    enroll(inputs, "second student")
    write_inputs_to_inbox(inputs, inbox, pull=2)
    nightly_output = run_cli(
        "nightly", "--inbox", str(inbox.root), "--models", "valid_enrollments"
    )
    assert "1 tenant-years recomputed" in nightly_output
    assert get_input_layers() == {"raw"}
    assert "second student" in run_cli("sql", "SELECT * FROM {build.valid_enrollments}")
    assert run_cli("unused") == ""
    run_cli("query", "chronic_absence_report")
    assert (data_dir / "wh" / "chronic_absence_report").exists()


def test_release_restages_only_when_inputs_or_settings_change(inputs, warehouse):
    def run_build(models, as_release=True):
        options = build.BuildOptions(["valid_enrollments"], as_release=as_release)
        assert build.build(warehouse, models, options=options)[0].status == "success"
        return warehouse.staging_table("studentSchoolAssociations").pinned().number

    enroll(inputs, "1")
    models = open_models(inputs.spark, inputs.write())
    rekeyed = Models(
        inputs.spark, models.raw, models.rules, replace(DEFAULTS, surrogate_keys={})
    )
    assert [
        run_build(models),
        run_build(models),
        run_build(rekeyed),
        run_build(rekeyed, False),
    ] == [1, 1, 2, 3]
    enroll(inputs, "2")
    assert run_build(open_models(inputs.spark, inputs.write(), rekeyed.settings)) == 4
    assert warehouse.table("build", "valid_enrollments").read().count() == 2


def test_refresh_stages_model_resources_in_single_pass_with_known_size(
    inputs, warehouse, monkeypatch
):
    stage_calls = []
    original_stage = staging.stage_with_account

    def spy_stage(raw, deletes, resources, size=None):
        stage_calls.append((len(resources), size))
        return original_stage(raw, deletes, resources, size)

    def refresh_and_verify(full):
        models = open_models(inputs.spark, inputs.write())
        refresh.refresh_changed(warehouse, models, "union_programs", full)
        stored_df = warehouse.table("wh", "union_programs").read()
        assert sorted(stored_df.collect()) == sorted(models.union_programs.collect())
        return rows(stored_df, "tenant_code program_family")

    monkeypatch.setattr(staging, "stage_with_account", spy_stage)
    cte = PROGRAM_FAMILIES["cte"]
    homeless = PROGRAM_FAMILIES["homeless"]
    association = {
        "id": "a",
        "student": "1",
        "programName": "Help",
        "beginDate": day(1),
    }
    for tenant in ("north", "south"):
        inputs.add(cte, tenant=tenant, **association)
    refresh_and_verify(full=True)

    inputs.delete(cte, "a", pull=2)
    assert refresh_and_verify(full=False) == multiset(("south", "cte"))

    # Synthetic edge cases: a duplicate row and documents with a missing key or id.
    inputs.tables["raw_students"].append(inputs.add(homeless, **association))
    inputs.add(homeless, **association | {"id": "keyless", "programName": None})
    inputs.add(cte, "null")
    assert refresh_and_verify(full=False) == multiset(
        ("north", "homeless"), ("south", "cte")
    )
    assert stage_calls == [(7, 2), (7, 2), (7, 6)]


def test_count_stored_changes_scans_only_rewritten_scopes_twice(spark, warehouse):
    def create_numbers_df(*values):
        return create_df(
            spark, "tenant_code string, api_year int, n int, label string", values
        )

    table = warehouse.scoped_table("wh", "numbers")
    key = ["tenant_code", "api_year", "n"]
    tenants = ("quiet", "edited", "emptied")
    table.overwrite(
        create_numbers_df(
            *((tenant, 2024, n, None) for tenant in tenants for n in (1, 2, 3))
        )
    )
    previous_version = table.pinned()
    table.replace_scopes(
        [Scope(tenant, 2024) for tenant in ("edited", "emptied", "new")],
        create_numbers_df(
            ("edited", 2024, 1, None), ("edited", 2024, 2, ""), ("new", 2024, 1, None)
        ),
    )
    for baseline in (previous_version, table):
        expected_df = compare.count_changes(baseline.read(), table.read(), key)
        actual_df = compare.count_stored_changes(baseline, table, key)
        assert sorted(actual_df.collect()) == sorted(expected_df.collect())
        assert actual_df.dtypes == expected_df.dtypes
    plan = (
        compare.count_stored_changes(table, table, key)
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    assert plan.collectLeaves().size() == 1


def test_retried_release_writes_only_changed_models(inputs, warehouse, monkeypatch):
    class DuplicateRowModels(Models):
        @property
        def chronic_absence(self):
            return super().chronic_absence.union(super().chronic_absence)

    def build_release(models):
        written_tables.clear()
        runs = build.build(warehouse, models, options=options)
        return sorted(written_tables), [run.row_count for run in runs]

    def spy_write_draft(table, *args, **kwargs):
        written_tables.append(table.location.name)
        return original_write_draft(table, *args, **kwargs)

    written_tables = []
    original_write_draft = ScopedTable.write_draft
    monkeypatch.setattr(ScopedTable, "write_draft", spy_write_draft)
    add_school_calendar(inputs, [1, 2])
    inputs.tables["raw_students"].append(enroll(inputs, "1"))
    enroll(inputs, None)
    mark(inputs, "1", 1)
    models = open_models(inputs.spark, inputs.write())
    model_names = ["chronic_absence", "daily_attendance"]
    options = build.BuildOptions(
        model_names, as_release=True, shared=SharedResultCache()
    )

    with pytest.raises(build.BuildError, match="1 repeated keys"):
        build_release(DuplicateRowModels(inputs.spark, models.raw, models.rules))
    assert release.get_latest_release(warehouse) == {}
    assert build_release(models) == (["chronic_absence"], [2, 1, 1, 2])
    assert {
        table.notes()["release"]
        for table in release.get_latest_release(warehouse).values()
    } == {2}

    voiding_settings = replace(DEFAULTS, voiding_withdraw_codes=("Moved",))
    rewritten_tables, _ = build_release(
        Models(inputs.spark, models.raw, models.rules, voiding_settings)
    )
    assert rewritten_tables == [*model_names, "valid_enrollments"]


def test_stored_rules_are_reused_only_when_source_lines_are_unchanged(
    inputs, warehouse
):
    def create_rules(line):
        # Synthetic edge cases: a null line and duplicate lines.
        inputs.tables["rule_lines"].clear()
        for _ in range(2):
            inputs.rules("grade_levels", line, None)
        return inputs.dataset().rules

    assert get_stored_rules(warehouse, create_rules("First,1")) is None
    loaded_rows = rows(
        load_rules(warehouse, create_rules("First,1"))["grade_levels"],
        "grade_level_integer",
    )
    stored_rules = get_stored_rules(warehouse, create_rules("First,1"))
    assert (
        rows(stored_rules["grade_levels"], "grade_level_integer") == loaded_rows
        and loaded_rows[1,] == 1
    )
    assert get_stored_rules(warehouse, create_rules("First,2")) is None


def test_candidate_build_reuses_staging_and_rematerializes_only_when_upstream_rules_change(
    inputs, warehouse, monkeypatch
):
    def spy_on(name):
        original = getattr(build, name)
        monkeypatch.setattr(
            build, name, lambda *args: calls.append(name) or original(*args)
        )

    def build_candidate(environment, rule_table, line):
        calls.clear()
        candidate = Warehouse(warehouse.root, environment)
        (candidate.layer("rules") / f"{rule_table}.csv").create(
            f"header\n{line}\n".encode()
        )
        models = Models(inputs.spark, raw, rules.with_files(candidate.layer("rules")))
        build.build(candidate, models, options=replace(options, base=warehouse))
        for table in [
            ("stage", "student_school_associations"),
            ("audit", "unstaged_records"),
        ]:
            candidate_df = candidate.table(*table).read()
            base_df = warehouse.table(*table).read()
            assert (
                sorted(candidate_df.collect()) == sorted(base_df.collect())
                and candidate_df.count() > 0
            )
            assert not set(candidate_df.inputFiles()) & set(base_df.inputFiles())
        return rows(
            candidate.table("wh", "chronic_absence").read(), "days_absent level_numeric"
        )

    add_school_calendar(inputs, range(1, 11))
    # Synthetic edge cases: a duplicate row and a row with a null student id.
    inputs.tables["raw_students"].append(enroll(inputs, "1"))
    enroll(inputs, None)
    mark(inputs, "1", 1)
    dataset, calls = inputs.dataset(), []
    raw, rules = dataset.raw, dataset.rules
    options = build.BuildOptions(["chronic_absence"], shared=SharedResultCache())
    spy_on("stage_resources")
    spy_on("materialize")
    build.build(warehouse, Models(inputs.spark, raw, rules), options=options)
    assert calls == ["stage_resources", "materialize"]

    assert build_candidate(
        "bands", "absentee_categories", "absentee_category,0,99,7,,"
    ) == multiset((1, 7))
    assert calls == []
    reweighted_rows = build_candidate(
        "weights", "attendance_events", "uri://core.example/,Absent,0.5,"
    )
    assert [days for days, _ in reweighted_rows] == [0.5] and calls == ["materialize"]

    enroll(inputs, "2")
    late_candidate = Warehouse(warehouse.root, "late")
    options = replace(options, models=["valid_enrollments"], base=warehouse)
    build.build(
        late_candidate, open_models(inputs.spark, inputs.write()), options=options
    )
    assert rows(
        late_candidate.table("build", "valid_enrollments").read(), "student_id"
    ) == multiset("1", "2")
