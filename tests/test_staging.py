import random
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from rollbook.functions.naming import DELETES_TABLE
from rollbook.functions.payload import Field
from rollbook.operators.records import current_records
from rollbook.operators.relational import union_all
from rollbook.plans.models import Models, open_models
from rollbook.plans.stage import stage_resources
from rollbook.queries import staging
from rollbook.settings import DEFAULTS
from rollbook.sources.resources import RESOURCES
from tests.support.inputs import multiset, day, pull_time, rows, uri
from tests.support.school import enroll


def test_keeps_latest_version_without_filling_nulls_from_older_versions(inputs):
    inputs.add("students", id="a", pull=2, studentUniqueId="1", firstName="Second")
    inputs.add("students", id="a", pull=2, studentUniqueId="1", firstName="Third")
    inputs.add(
        "students",
        id="a",
        pull=1,
        studentUniqueId="1",
        firstName="First",
        lastSurname="X",
    )
    students = inputs.run(staging.project_students)
    assert rows(students, "first_name last_name") == multiset(("Third", None))


def test_tombstone_deletes_versions_from_same_or_earlier_pull_only(inputs):
    for record_id, delete_pull in {"before": 1, "same": 2, "after": 3}.items():
        inputs.delete("students", record_id, pull=delete_pull)
        inputs.add("students", id=record_id, pull=2, studentUniqueId=record_id)
    inputs.delete("students", "never-loaded")
    inputs.tables["raw_students"] *= 2
    assert rows(inputs.run(staging.project_students), "student_id") == multiset(
        "before"
    )
    assert rows(
        inputs.run(staging.latest_version), "record_id copies is_deleted"
    ) == multiset(("before", 1, False), ("same", 1, True), ("after", 1, True))


def test_record_ids_are_scoped_by_tenant_year_and_resource(inputs):
    for scope in ({}, {"tenant": "south"}, {"year": 2025}):
        inputs.add("students", id="a", studentUniqueId="1", **scope)
    inputs.delete("students", "a", tenant="south")
    inputs.delete("parents", "a")
    result = inputs.run(staging.project_students)
    assert rows(result, "tenant_code api_year") == multiset(
        ("north", 2024), ("north", 2025)
    )


def test_natural_key_falls_back_to_older_record_but_not_older_version(inputs):
    inputs.add("students", id="old", pull=1, studentUniqueId="1")
    inputs.add("students", id="new", pull=2, studentUniqueId="1")
    inputs.delete("students", "new", pull=3)
    inputs.add("students", id="lost-its-key", pull=1, studentUniqueId="2")
    inputs.add("students", id="lost-its-key", pull=2)
    assert rows(inputs.run(staging.project_students), "record_id") == multiset("old")


def test_staging_tables_match_replay_of_random_pulls(inputs, warehouse):
    rng, change_log = random.Random(7), []
    for _ in range(400):
        record_id = str(rng.randrange(60))
        pull = rng.randrange(8)
        if rng.random() < 0.2:
            row = inputs.delete("students", record_id, pull=pull)
            student = "deleted"
        else:
            student = rng.choice([None, *map(str, range(30))])
            row = inputs.add(
                "students", id=record_id, pull=pull, studentUniqueId=student
            )
        change_log.append(
            (pull, student == "deleted", row["file_row_number"], record_id, student)
        )
    latest_by_id = {entry[3]: entry for entry in sorted(change_log)}
    expected = {
        e[4]: e[3]
        for e in sorted(latest_by_id.values())
        if e[4] not in (None, "deleted")
    }

    models = open_models(inputs.spark, inputs.write())
    stage_resources(warehouse, models, ["students"])
    for staged in (
        models.staged("students"),
        warehouse.staging_table("students").read(),
    ):
        assert rows(staged, "student_id record_id") == multiset(*expected.items())


def test_staging_reconciles_row_counts_and_quarantines_invalid_rows(inputs, warehouse):
    inputs.add("students", id="a", studentUniqueId="1")
    inputs.add("students", id="a", studentUniqueId="1")
    inputs.add("students", id="b", studentUniqueId="1", nickname="Bee")
    inputs.add("students", '{"id": "keyless"}')
    inputs.add("students", id="gone", studentUniqueId="2")
    inputs.delete("students", "gone")
    inputs.tables["raw_students"].append(inputs.add("students", "[]"))
    settings = replace(
        DEFAULTS, extensions={"students": (Field("nickname", "nickname"),)}
    )
    models = open_models(inputs.spark, inputs.write(), settings)

    row_counts = stage_resources(
        warehouse, models, ["students", "bellSchedules", "lockers"]
    )

    columns = "name raw_rows records current_records keyless_records staged_rows"
    assert rows(row_counts, columns) == multiset(("students", 7, 4, 3, 1, 1))
    for names in (["students"], ["grades"]):
        stage_resources(warehouse, models, names)
    quarantine = warehouse.table("audit", "unstaged_records").read()
    assert rows(quarantine, "reason v") == multiset(
        ("no_id", "[]"), ("no_key", '{"id": "keyless"}')
    )
    students = warehouse.staging_table("students").read()
    assert "k_student" in students.columns
    assert rows(students, "nickname") == multiset("Bee")
    schedules = warehouse.staging_table("bellSchedules").read()
    assert schedules.isEmpty() and ("school_id", "bigint") in schedules.dtypes
    assert warehouse.staging_table("lockers").read().isEmpty()


def test_single_pass_staging_matches_per_resource_staging(spark, sample_dir, warehouse):
    models = open_models(spark, sample_dir)
    names = [
        name
        for name, resource in RESOURCES.items()
        if resource.export == "raw_teaching"
    ]
    stage_resources(warehouse, models, names)
    for name in names:
        expected = models.staged(name)
        columns = models.staged(name).columns
        actual = warehouse.staging_table(name).read().select(columns)
        assert sorted(map(str, actual.collect())) == sorted(
            map(str, expected.collect())
        )


def test_history_creates_new_version_on_change_and_after_delete(inputs):
    name = "studentSchoolAssociations"
    inputs.delete(name, "a", pull=0)
    for pull, school in {1: 10, 2: 10, 3: 20, 4: 20, 5: 20}.items():
        inputs.add(name, id="a", pull=pull, student="1", school=school, untracked=pull)
    inputs.delete(name, "a", pull=4)
    history = inputs.run(staging.record_history)
    assert rows(history, "version_number school_id valid_from valid_to") == multiset(
        (1, 10, pull_time(1), pull_time(3)),
        (2, 20, pull_time(3), pull_time(4)),
        (3, 20, pull_time(5), None),
    )


def test_snapshot_diff_compares_values_by_natural_key_not_record_id(inputs):
    def add_grade(section, letter, **extra_fields):
        key = {"student": "1", "section": section, "periodSequence": 1}
        inputs.add("grades", letterGradeEarned=letter, **key, **extra_fields)

    add_grade("re-entered", "A")
    add_grade("re-entered", "A", pull=5)
    add_grade("cleared", "B")
    add_grade("cleared", None, pull=5)
    add_grade("dropped", None, id="dropped")
    inputs.delete("grades", "dropped", pull=5)
    add_grade("new", "C", pull=5)
    diff = inputs.run(staging.snapshot_diff, since=pull_time(5))
    assert rows(diff, "section_id change_type old_letter new_letter") == multiset(
        ("cleared", "changed", "B", None),
        ("dropped", "removed", None, None),
        ("new", "added", None, "C"),
    )


def test_surrogate_keys_do_not_collide_across_field_boundaries(inputs):
    for student, section in [
        ("ab", "c"),
        ("a", "bc"),
        ('a","b', "c"),
        ("a", 'b","c'),
        ("A", "bc"),
    ]:
        inputs.add(
            "studentSectionAssociations",
            student=student,
            section=section,
            beginDate=day(1),
        )
    inputs.add("students", studentUniqueId="a")
    result = inputs.run(staging.surrogate_keys).collect()
    assert len({row.k_student_section for row in result}) == 5
    assert len({row.k_student for row in result}) == 4
    assert all(row.student_found == (row.student_id == "a") for row in result)


def test_flattening_array_preserves_every_parent_row(inputs):
    name = "studentEducationOrganizationAssociations"
    address = {"city": "Elm"}
    inputs.add(name, student="1", org=1, addresses=[address, None, address])
    inputs.add(name, student="2", org=1, addresses=[None])
    assert rows(
        inputs.run(staging.flatten_addresses), "student_id list_position city"
    ) == multiset(("1", 1, "Elm"), ("1", 3, "Elm"), ("2", 0, None))


@pytest.mark.parametrize("extensions", [None, {"studentSchoolAssociations": None}])
def test_null_extension_setting_adds_no_columns(inputs, extensions):
    settings = replace(DEFAULTS, extensions=extensions)
    assert (
        inputs.run(staging.enrollment_extensions, settings=settings).columns[-1]
        == "entry_date"
    )


def test_extension_value_exceeding_decimal_scale_is_null(inputs):
    for fte in (0.25, 0.333):
        enroll(inputs, str(fte), _ext={"state": {"fte": fte}})
    assert rows(inputs.run(staging.enrollment_extensions), "fte") == multiset(
        0.25, None
    )


def test_descriptors_resolve_from_latest_pull_in_same_scope(inputs):
    def add_descriptor(code, description, host="core.example", **metadata):
        inputs.add(
            "gradeLevelDescriptors",
            table="raw_descriptors",
            namespace=f"uri://{host}/GradeLevelDescriptor",
            codeValue=code,
            shortDescription=description,
            **metadata,
        )

    add_descriptor("2", "Dropped later", pull=1)
    add_descriptor("1", "First", pull=2)
    add_descriptor("1", "State first", host="state.example", pull=2)
    add_descriptor("2", "Another tenant's", pull=2, tenant="south")
    for student, grade in enumerate(["1", uri("1", "state.example"), uri("2"), None]):
        inputs.add(
            "studentSchoolAssociations",
            student=str(student),
            school=1,
            entryDate=day(1),
            entryGradeLevelDescriptor=grade,
        )
    assert rows(
        inputs.run(staging.resolve_descriptors), "student_id grade_description"
    ) == multiset(("0", "First"), ("1", "State first"), ("2", None), ("3", None))


@pytest.mark.parametrize("versioned", [False, True])
def test_records_with_changed_keys_are_deduplicated_across_partitions(
    inputs, warehouse, monkeypatch, versioned
):
    monkeypatch.setattr("rollbook.operators.staging._COPIES_PER_TASK", 50)
    rng = random.Random(11)
    for i in range(300):
        student = rng.choice([None, *map(str, range(20))])
        record_id, pull = str(i % 60), rng.randrange(8)
        inputs.add("students", id=record_id, pull=pull, studentUniqueId=student)
        if rng.random() < 0.2:
            inputs.delete("students", record_id, pull=rng.randrange(8))
    dataset = inputs.dataset()
    changes = union_all(
        [dataset.raw.rows(), dataset.raw.tombstones().selectExpr("*", "1 AS gone")]
    )
    version_expr = (
        "IF(file_row_number % 3 = 0, NULL, hash(file_row_number))"
        if versioned
        else "NULL"
    )
    table_expr = f"IF(gone = 1, '{DELETES_TABLE}', 'students') AS target_table"
    warehouse.raw.append(
        changes.selectExpr("*", f"BIGINT({version_expr}) AS change_version", table_expr)
    )
    models = Models(inputs.spark, warehouse.raw, dataset.rules)

    row_counts = stage_resources(warehouse, models, ["students"])

    columns = "student_id record_id file_row_number"
    staged = warehouse.staging_table("students")
    assert rows(staged.read(), columns) == rows(models.staged("students"), columns)
    current_count = current_records(
        warehouse.raw.rows(), warehouse.raw.tombstones()
    ).count()
    assert rows(row_counts, "raw_rows records current_records") == multiset(
        (300, 60, current_count)
    )


def test_surrogate_key_compressed_size_is_close_to_16_bytes(inputs, warehouse):
    for student in range(1000):
        inputs.add("students", studentUniqueId=str(student))
    stage_resources(warehouse, open_models(inputs.spark, inputs.write()), ["students"])
    footers = map(
        pq.read_metadata, warehouse.staging_table("students").read().inputFiles()
    )
    key_chunks = (
        footer.row_group(0).column(footer.schema.names.index("k_student"))
        for footer in footers
    )
    assert 16_000 < sum(chunk.total_compressed_size for chunk in key_chunks) < 24_000
