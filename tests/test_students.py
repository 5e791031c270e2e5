"""Tests for enrollment, demographics, program and family queries."""

import itertools
import random
from dataclasses import replace

from rollbook.queries import enrollment, families, students
from rollbook.settings import DEFAULTS, FeatureFlags
from rollbook.sources.resources import PROGRAM_FAMILIES
from tests.support.inputs import multiset, day, records, rows, uri
from tests.support.school import enroll, add_school_calendar


def add_profile(inputs, student, org=1, **fields):
    inputs.add(
        "studentEducationOrganizationAssociations", student=student, org=org, **fields
    )


def spell(
    inputs,
    student,
    program,
    begin,
    end=None,
    name="studentProgramAssociations",
    **fields,
):
    inputs.add(
        name,
        student=student,
        programName=program,
        beginDate=begin,
        endDate=end,
        **fields,
    )


def test_voiding_withdraw_codes_require_exact_match(inputs):
    for code in (
        None,
        "no show",
        "No show ",
        "No show",
        uri("Invalid enrollment", "x.example"),
    ):
        enroll(inputs, str(code), exitWithdrawTypeDescriptor=code)
    enroll(inputs, "No show", pull=0)
    result = inputs.run(enrollment.valid_enrollments)
    assert rows(result, "withdraw_code") == multiset(None, "no show", "No show ")
    keep_all = replace(DEFAULTS, voiding_withdraw_codes=())
    assert inputs.run(enrollment.valid_enrollments, settings=keep_all).count() == 5


def test_enrollment_overlaps_match_brute_force_comparison(inputs):
    rng = random.Random(5)
    exit_days = {
        (rng.choice("ab"), rng.randrange(15), rng.randrange(3)): exit_day
        for exit_day in rng.choices([None, *range(15)], k=30)
    }
    for (student, entry_day, school), exit_day in exit_days.items():
        enroll(inputs, student, entry_day, exit_day, school)
    expected = []
    for a, b in itertools.combinations(sorted(exit_days), 2):
        end = min(
            (exit_days[key] for key in (a, b) if exit_days[key] is not None),
            default=None,
        )
        if a[0] == b[0] and (end is None or b[1] <= end):
            overlap_days = None if end is None else end - b[1] + 1
            expected.append((a[0], day(a[1]), a[2], day(b[1]), b[2], overlap_days))
    columns = "first_entry_date first_school_id second_entry_date second_school_id overlap_days"
    result = inputs.run(enrollment.enrollment_overlaps)
    assert rows(result, f"student_id {columns}") == multiset(*expected)


def test_mobility_counts_distinct_students_and_excludes_summer_enrollments(inputs):
    add_school_calendar(inputs, [10, 20])
    enrollments = [
        ("back", 5, 12),
        ("back", 15, 20),
        ("both", 11, 19),
        ("summer", 1, 9),
    ]
    for student, entry_day, exit_day in enrollments:
        enroll(inputs, student, entry_day, exit_day)
    columns = "students late_arrivals early_leavers stability_rate"
    assert rows(inputs.run(enrollment.school_mobility), columns) == multiset(
        (2, 1, 1, 0.5)
    )


def test_progression_requires_consecutive_years(inputs):
    inputs.rules("grade_levels", "1,1", "2,2", "3,3")
    for student, grade in {"up": "3", "same": "2", "down": "1", "odd": "Mixed"}.items():
        enroll(inputs, student, entryGradeLevelDescriptor="2")
        enroll(inputs, student, entryGradeLevelDescriptor=grade, year=2025)
    for year in (2024, 2027):
        enroll(inputs, "away", year=year)
    enroll(inputs, "up", tenant="south")
    assert rows(
        inputs.run(enrollment.year_to_year_progression), "student_id outcome"
    ) == multiset(
        ("up", "promoted"),
        ("same", "retained"),
        ("down", "moved_down"),
        ("odd", "unknown"),
        ("away", "left"),
    )


def test_ethnicity_takes_precedence_and_races_are_deduplicated(inputs):
    add_profile(inputs, "both", hispanicLatinoEthnicity=True, races=["Ash", "Elm"])
    add_profile(inputs, "two", races=["Ash", "Elm"])
    add_profile(inputs, "one", races=["Ash", None, uri("Ash")])
    add_profile(inputs, "none", org=1, races=["Ash"])
    add_profile(inputs, "none", org=2, pull=2)
    assert rows(
        inputs.run(students.race_ethnicity), "student_id race_count race_ethnicity"
    ) == multiset(
        ("both", 2, "Latinx"),
        ("two", 2, "Multiple"),
        ("one", 1, "Ash"),
        ("none", 0, "Unknown"),
    )


def test_indicator_schema_can_be_derived_from_rules(inputs):
    values = [("Devices", "9"), ("Devices", "10"), ("Devices", "many"), ("Bus", "TRUE")]
    add_profile(
        inputs,
        "1",
        indicators=[{"indicatorName": n, "indicator": v} for n, v in values],
    )
    add_profile(inputs, "2")
    settings = replace(DEFAULTS, pivot_columns={})
    assert (
        inputs.run(students.student_indicators, settings=settings).columns[-1]
        == "student_id"
    )

    inputs.rules("student_indicators", "Devices,devices,int", "Bus,by_bus,boolean")
    result = inputs.run(students.student_indicators, settings=settings)
    assert result.dtypes[3:] == [("by_bus", "boolean"), ("devices", "int")]
    assert rows(result, "student_id by_bus devices") == multiset(
        ("1", True, 10), ("2", None, None)
    )


def test_program_flags_respect_rule_toggles_and_is_ever_ignores_future_years(inputs):
    inputs.rules(
        "student_programs", "Lab,gifted,true,true,true", "Boost,reading,,false,true"
    )
    for year in (2024, 2025):
        inputs.add("students", studentUniqueId="1", year=year)
    spell(inputs, "1", "Lab", "2024-03-01", "2024-03-01")
    spell(inputs, "1", "Boost", "2020-01-01", year=2025)
    columns = "api_year indicator_name is_active is_annual is_ever"
    assert rows(inputs.run(students.program_flags), columns) == multiset(
        (2024, "gifted", True, True, True),
        (2025, "gifted", False, False, True),
        (2024, "reading", None, None, False),
        (2025, "reading", None, None, True),
    )


def test_special_ed_flags_use_rule_specific_dates_and_exclusions(inputs):
    name = PROGRAM_FAMILIES["special_ed"]
    for student in ("speech", "late", "none"):
        inputs.add("students", studentUniqueId=student)
    spell(
        inputs,
        "speech",
        "Speech Only",
        "2023-01-01",
        name=name,
        iepBeginDate="2023-01-01",
    )
    spell(
        inputs,
        "late",
        "Support",
        "2022-01-01",
        "2023-06-30",
        name,
        iepBeginDate="2024-06-30",
    )
    columns = "student_id is_active is_annual is_iep_active is_iep_annual"
    assert rows(inputs.run(students.special_ed_status), columns) == multiset(
        ("speech", True, True, False, False),
        ("late", False, False, False, True),
        ("none", False, False, False, False),
    )


def test_program_families_can_be_disabled(inputs):
    for family in ("cte", "homeless"):
        spell(inputs, "1", "Any", "2023-09-01", name=PROGRAM_FAMILIES[family])
    for disabled, expected in {
        ("cte",): ["homeless"],
        tuple(PROGRAM_FAMILIES): [],
    }.items():
        settings = replace(
            DEFAULTS, switches=FeatureFlags(disabled_program_families=disabled)
        )
        result = inputs.run(students.union_programs, settings=settings)
        assert rows(result, "program_family") == multiset(*expected)


def test_student_without_attributes_gets_default_dimension_row(inputs):
    inputs.add("students", studentUniqueId="1")
    (row,) = records(
        inputs.run(students.student_dimension).drop("tenant_code", "api_year")
    )
    assert {column: value for column, value in row.items() if value is not None} == {
        "student_id": "1",
        "race_ethnicity": "Unknown",
        "is_economic_disadvantaged": False,
        "is_foster": False,
        "is_homeless": False,
        "is_special_ed_active": False,
    }
    assert rows(
        inputs.run(students.student_subgroups), "value_display_name"
    ) == multiset("all_students", "Unknown", None, None, None)


def test_contact_record_fully_overrides_newer_parent_record(inputs):
    inputs.add("studentContactAssociations", student="1", contactUniqueId="x", pull=1)
    inputs.add(
        "studentParentAssociations",
        student="1",
        parentUniqueId="x",
        pull=2,
        livesWith=True,
    )
    inputs.add(
        "studentParentAssociations", student="2", parentUniqueId="x", livesWith=True
    )
    inputs.add("contacts", contactUniqueId="x", firstName="New", pull=1)
    inputs.add(
        "parents", parentUniqueId="x", firstName="Old", lastSurname="Old", pull=2
    )
    columns = "student_id source lives_with first_name last_name"
    assert rows(inputs.run(families.union_contacts), columns) == multiset(
        ("1", "contacts", None, "New", None), ("2", "parents", True, "New", None)
    )
