"""Check reports against hand-computed results for rows with nulls, ties and unmapped codes."""

from datetime import date

import pytest

from rollbook.queries import (
    assessments,
    attendance,
    audits,
    discipline,
    enrollment,
    families,
    grades,
    ingestion,
    risk,
    schools,
    students,
)
from tests.support.inputs import multiset, day, records, rows, uri
from tests.support.school import enroll, mark, add_school_calendar

PROFILES_RESOURCE = "studentEducationOrganizationAssociations"


def get_true_flags(result, key):
    return {
        row[key]: {name for name in row if row[name] is True} for row in records(result)
    }


def add_student(inputs, student, sex):
    inputs.add("students", studentUniqueId=student)
    inputs.add(PROFILES_RESOURCE, student=student, org=1, sexDescriptor=sex)


def add_grades(inputs, section, letters, student="1"):
    for period, letter in enumerate(letters):
        key = {"student": student, "section": section, "periodSequence": period}
        inputs.add("grades", letterGradeEarned=letter, **key)


@pytest.fixture
def act(inputs):
    """Return a function that adds a discipline action."""
    inputs.rules(
        "discipline_actions", "Out,5,true,,,", "Expel,9,,,TRUE,", "Talk,,,,,true"
    )

    def add_action(student, *codes, **extra_fields):
        action_id = str(len(inputs.tables["raw_outcomes"]))
        fields = {
            "disciplineActionIdentifier": action_id,
            "disciplines": codes,
            **extra_fields,
        }
        inputs.add("disciplineActions", student=student, **fields)

    return add_action


def test_disabled_domains_and_program_families_require_exact_match(inputs):
    inputs.endpoint("studentAssessments", domain="assessment")
    inputs.endpoint("disciplineActions", domain="discipline", enabled=False)
    inputs.endpoint("grades", domain="Assessment", program_family="cte")
    for name in (
        "studentAssessments",
        "disciplineActions",
        "grades",
        "students",
        "students",
    ):
        inputs.add(name, "[]")
    assert rows(
        inputs.run(audits.gate_domains), "setting domain kept_rows"
    ) == multiset(
        ("default", "discipline", 1),
        ("default", "Assessment", 1),
        ("default", None, 2),
        ("lean", None, 2),
    )


def test_crosswalk_maps_codes_by_exact_key(inputs, act):
    add_school_calendar(inputs, [])
    inputs.rules("grade_levels", "First,")
    mark(inputs, "1", 1)
    mark(inputs, "1", 2, uri("Absent", "state.example"))
    for student, grade in enumerate([uri("First", "state.example"), "first", None]):
        enroll(inputs, str(student), entryGradeLevelDescriptor=grade)
    act("1", "Talk", "Talk", None)
    assert rows(
        inputs.run(audits.crosswalk_coverage), "namespace code uses is_mapped"
    ) == multiset(
        ("uri://core.example/", "Absent", 1, True),
        ("uri://state.example/", "Absent", 1, False),
        ("uri://state.example/", "First", 1, True),
        ("uri://core.example/", "first", 1, False),
        ("uri://core.example/", "Talk", 2, True),
    )


def test_orphans_include_deleted_and_cross_tenant_references_but_not_nulls(inputs):
    inputs.add("students", studentUniqueId="here")
    inputs.add("students", id="x", studentUniqueId="deleted")
    inputs.delete("students", "x")
    inputs.add("schools", schoolId=1, tenant="south")
    inputs.add("sections", sectionIdentifier="without a school")
    for student in ("here", "deleted"):
        enroll(inputs, student)
    assert rows(
        inputs.run(audits.orphan_references), "target missing_id orphan_records"
    ) == multiset(("students", "deleted", 1), ("schools", "1", 2))


def test_pull_backlog_distinguishes_stalled_from_never_pulled_feeds(inputs):
    inputs.endpoint("grades", fetch_deletes=None)
    inputs.logged_run("grades", max_version=1)
    inputs.logged_run("grades", "failed", max_version=3)
    for version in (1, 2, 3, 4):
        inputs.change(version, "grades", "{}", is_delete=version == 4)
    inputs.change(5, "lockers", "{}")
    columns = "name previous_version waiting_changes is_pulled"
    assert rows(inputs.run(ingestion.pull_backlog), columns) == multiset(
        ("grades", 1, 2, True), ("grades", None, 1, False), ("lockers", None, 1, False)
    )


def test_subgroup_rates_use_summed_days_and_include_null_group(inputs):
    add_school_calendar(inputs, [1, 2, 3, 4])
    for student, first_day in {"a": 1, "b": 4, "unknown": 1}.items():
        enroll(inputs, student, first_day)
    add_student(inputs, "a", "Female")
    add_student(inputs, "b", None)
    mark(inputs, "b", 4)
    report = inputs.run(attendance.attendance_by_subgroup)
    report = report.where("subgroup_category IN ('all_students', 'gender')")
    assert rows(report, "subgroup_category students attendance_rate") == multiset(
        ("all_students", 2, 80), ("gender", 1, 100), ("gender", 1, 0)
    )


def test_section_attendance_deduplicates_days_and_keeps_max_event(inputs):
    add_school_calendar(inputs, [1, 2, 4])
    inputs.add("sections", sectionIdentifier="s", school=1)
    for section, first_day, last_day in [("s", 1, 2), ("s", 2, 3), ("unknown", 1, 4)]:
        date_range = {"beginDate": day(first_day), "endDate": day(last_day)}
        inputs.add(
            "studentSectionAssociations", student="1", section=section, **date_range
        )
    for day_number, code in [
        (2, "Absent"),
        (2, "Ill"),
        (2, "Unmapped"),
        (3, "Ill"),
        (4, "Ill"),
    ]:
        event = {
            "eventDate": day(day_number),
            "attendanceEventCategoryDescriptor": code,
        }
        inputs.add("studentSectionAttendanceEvents", student="1", section="s", **event)
    columns = "calendar_date attendance_code is_absent is_generated"
    assert rows(inputs.run(attendance.section_attendance), columns) == multiset(
        (day(1), "In Attendance", 0, True), (day(2), "Ill", 1, False)
    )


def test_census_sorts_grades_by_number_then_name_with_nulls_last(inputs):
    inputs.rules("grade_levels", "Tenth,10", "Second,2", "Also second,2", "Ungraded,")
    for student, grade in enumerate(
        ["Tenth", None, "Ungraded", "Second", "Also second", "Odd"]
    ):
        enroll(inputs, str(student), 31, 31, entryGradeLevelDescriptor=grade)
    enroll(inputs, "0", entryGradeLevelDescriptor="Tenth")
    enroll(inputs, "left the day before", 1, 30, entryGradeLevelDescriptor="Tenth")
    expected_order = ["Also second", "Second", "Tenth", "Odd", "Ungraded", None]
    census = inputs.run(enrollment.enrollment_census)
    assert rows(census, "sort_position grade_level students") == multiset(
        *((position, grade, 1) for position, grade in enumerate(expected_order, 1))
    )


def test_stability_requires_enrollment_on_every_school_day(inputs):
    add_school_calendar(inputs, [1, 2, 5, 6, 7])
    enrollments = {
        "gap": [(1, 2), (6, 7)],
        "weekend": [(1, 2), (5, None)],
        "late": [(2, None)],
    }
    for student, intervals in (
        enrollments | {"brief": [(3, 4)], "summer": [(8, 9)]}
    ).items():
        for first_day, last_day in intervals:
            enroll(inputs, student, first_day, last_day)
    columns = "students late_arrivals early_leavers stability_rate"
    assert rows(inputs.run(enrollment.school_mobility), columns) == multiset(
        (4, 2, 1, 0.25)
    )


def test_characteristic_flags_match_exact_code_in_any_namespace(inputs):
    inputs.rules(
        "student_characteristics",
        "Foster,is_foster",
        "Shelter,is_homeless",
        "X,is_other",
    )
    codes = [uri("Foster", "state.example"), "shelter", "X", None]
    inputs.add(PROFILES_RESOURCE, student="1", org=1, characteristics=codes)
    inputs.add(PROFILES_RESOURCE, student="2", org=1)
    result = inputs.run(students.characteristic_flags).dropna()
    assert get_true_flags(result, "student_id") == {"1": {"is_foster"}, "2": set()}


def test_multiple_codes_can_map_to_one_course_flag(inputs):
    inputs.rules(
        "course_level_characteristics",
        "AP,is_ap",
        "Placement,is_ap",
        "Honors,is_honors",
    )
    inputs.add(
        "courses", courseCode="a", levelCharacteristics=["Placement", " Honors", None]
    )
    inputs.add("courses", courseCode="b", levelCharacteristics=[])
    result = inputs.run(schools.course_level_flags).drop("course_title").dropna()
    assert get_true_flags(result, "course_code") == {"a": {"is_ap"}, "b": set()}


def test_identifier_pivot_keeps_lexicographic_max(inputs):
    inputs.rules("id_types_staff", "State,state_staff_id", "Old,state_staff_id")
    codes = [("State", "10"), ("Old", "9"), ("State", None), ("Unmapped", "99")]
    id_codes = [
        {"systemDescriptor": system, "identificationCode": code}
        for system, code in codes
    ]
    inputs.add("staffs", staffUniqueId="1", identificationCodes=id_codes)
    inputs.add("schools", schoolId=1, identificationCodes=id_codes)
    assert rows(
        inputs.run(students.pivot_identifiers), "entity state_staff_id state"
    ) == multiset(("staff", "9", None), ("school", None, None))


def test_contact_takes_precedence_over_parent_with_same_id(inputs):
    inputs.rules("parent_email_types", "Home,home", "Personal,home", "Work,work")

    def make_emails(**addresses):
        return [
            {"typeDescriptor": kind, "address": email}
            for kind, email in addresses.items()
        ]

    contact_emails = make_emails(
        Home="a@x.test", Personal="b@x.test", Other="z@x.test", Work=None
    )
    inputs.add("contacts", contactUniqueId="1", electronicMails=contact_emails)
    inputs.add(
        "parents",
        parentUniqueId="1",
        electronicMails=make_emails(Work="w@x.test"),
        pull=2,
    )
    inputs.add("parents", parentUniqueId="2")
    assert rows(
        inputs.run(families.contact_points), "contact_id home_email work_email"
    ) == multiset(("1", "b@x.test", None), ("2", None, None))


def test_org_hierarchy_keeps_schools_with_missing_parent_agencies(inputs):
    for school, district in {1: 10, 2: 20, 3: None}.items():
        inputs.add("schools", schoolId=school, localEducationAgencyId=district)
    for district, year in {10: 2024, 20: 2025}.items():
        agency = {"localEducationAgencyId": district, "stateEducationAgencyId": 7}
        inputs.add(
            "localEducationAgencies", nameOfInstitution="Elm", year=year, **agency
        )
    assert rows(
        inputs.run(schools.org_hierarchy), "lea_id lea_name sea_id sea_name"
    ) == multiset(
        (10, "Elm", 7, None), (20, None, None, None), (None, None, None, None)
    )


def test_membership_requires_network_but_allows_unmapped_purpose(inputs):
    inputs.rules("network_association_types", "Charter,member,management")
    for network, purpose in {1: uri("Charter"), 2: "Other", 3: None}.items():
        fields = {"networkId": network, "networkPurposeDescriptor": purpose}
        inputs.add("educationOrganizationNetworks", **fields)
    for network in (1, 2, 3, 4):
        inputs.add("educationOrganizationNetworkAssociations", networkId=network, org=9)
    assert rows(
        inputs.run(schools.network_membership), "network_purpose network_type"
    ) == multiset(("Charter", "management"), ("Other", None), (None, None))


def test_employer_comes_from_latest_active_employment(inputs):
    as_of_date = date(2024, 3, 1)
    day_before = date(2024, 2, 29)
    for staff, end in {
        "hired": as_of_date,
        "unknown": None,
        "left": day_before,
    }.items():
        fields = {"staff": staff, "org": 1, "beginDate": day(1), "endDate": end}
        inputs.add("staffEducationOrganizationAssignmentAssociations", **fields)
    for org, hire_day, end in [
        (9, 1, None),
        (5, 2, None),
        (6, 2, as_of_date),
        (7, 3, day_before),
    ]:
        fields = {
            "staff": "hired",
            "org": org,
            "hireDate": day(hire_day),
            "endDate": end,
        }
        inputs.add("staffEducationOrganizationEmploymentAssociations", **fields)
    assert rows(
        inputs.run(schools.staff_assignments), "staff_id employer_org_id"
    ) == multiset(("hired", 6), ("unknown", None))


def test_courses_with_enough_mapped_grades_rank_by_failure_rate_then_code(inputs):
    for course, letters in {
        "b": "AF",
        "a": "DDBB",
        "c": "AA",
        "d": "AA",
        "few": "F?",
    }.items():
        offering = {"localCourseCode": course, "school": 1, "sessionName": "Fall"}
        inputs.add("courseOfferings", course=course, **offering)
        inputs.add("sections", sectionIdentifier=course, **offering)
        add_grades(inputs, course, letters)
    add_grades(inputs, "no such section", "FF")
    ranking = inputs.run(grades.course_failure_ranking, min_grades=2)
    assert rows(ranking, "failure_rank course_code dorf_rate") == multiset(
        (1, "a", 0.5), (2, "b", 0.5), (3, "c", 0)
    )


def add_assessment_result(inputs, result_id, assessment="math", **fields):
    key = {"assessmentIdentifier": assessment, "namespace": "n"}
    inputs.add(
        "studentAssessments", studentAssessmentIdentifier=result_id, **key, **fields
    )


def scores(name, *results):
    return [{"scoreName": name, "result": result} for result in results]


def test_objective_scores_are_aggregated_by_code(inputs):
    inputs.rules("objective_assessment_scores", "math,n,algebra,Points,raw_score")
    results = [
        ("algebra", ["9", "n/a"]),
        ("algebra", ["10"]),
        ("unmapped", ["3"]),
        (None, ["4"]),
    ]
    objectives = [
        {"identificationCode": c, "scoreResults": scores("Points", *r)}
        for c, r in results
    ]
    add_assessment_result(inputs, "1", objectives=objectives)
    add_assessment_result(inputs, "without objectives")
    assert rows(
        inputs.run(assessments.objective_scores), "objective_code raw_score"
    ) == multiset(("algebra", 10), ("unmapped", None))


def test_subject_resolves_from_scores_then_falls_back_to_assessment(inputs):
    inputs.rules(
        "student_assessment_subject",
        *(f"math,n,Form,{r}" for r in ("1,A", "2,B", "3,")),
    )
    assessment_fields = {"namespace": "n", "academicSubjectDescriptor": uri("Math")}
    inputs.add("assessments", assessmentIdentifier="math", **assessment_fields)
    add_assessment_result(inputs, "both", scoreResults=scores("Form", "2", "1"))
    add_assessment_result(inputs, "null rule", scoreResults=scores("Form", "3", None))
    add_assessment_result(inputs, "unknown", "art", scoreResults=scores("Form", "1"))
    subjects = inputs.run(assessments.assessment_subject)
    assert rows(subjects, "academic_subject subject_source") == multiset(
        ("B", "score"), ("Math", "assessment"), (None, "none")
    )


def test_actions_are_deduplicated_by_code_and_aggregated_by_school(inputs, act):
    act("1", "Out", uri("Out", "state.example"), "out", school=1, incident="fight")
    act("1", "Talk", school=1, incident="fight")
    act("1", "Expel")
    act("without codes")
    columns = "discipline_action is_mapped severity_order is_oss is_minor"
    assert rows(inputs.run(discipline.classify_actions), columns) == multiset(
        ("Out", True, 5, True, False),
        ("out", False, None, False, False),
        ("Talk", True, None, False, True),
        ("Expel", True, 9, False, False),
    )
    columns = (
        "school_id action_count incident_count oss_count expulsion_count unmapped_count"
    )
    assert rows(inputs.run(discipline.discipline_summary), columns) == multiset(
        (1, 3, 1, 1, 0, 1), (None, 1, 0, 0, 1, 0)
    )


def test_risk_ratio_is_null_without_suspensions_in_comparison_group(inputs, act):
    for student, sex in {"1": "Female", "2": "Female", "3": None}.items():
        add_student(inputs, student, sex)
    for student, code in [
        ("1", "Out"),
        ("1", "Out"),
        ("3", "Expel"),
        ("unknown", "Out"),
    ]:
        act(student, code)
    report = inputs.run(discipline.suspension_disparity)
    report = report.where("subgroup_category IN ('all_students', 'gender')")
    assert rows(
        report, "students suspended_students others_rate risk_ratio"
    ) == multiset((3, 1, None, None), (2, 1, 0, None), (1, 0, 0.5, 0))


def test_warning_flags_default_to_false_and_do_not_duplicate_rows(inputs, act):
    add_school_calendar(inputs, range(1, 21))
    for student, school in [
        ("all three", 1),
        ("all three", 2),
        ("nearly", 1),
        ("no data", 2),
    ]:
        enroll(inputs, student, school=school)
    for student, day_number in [("all three", 1), ("all three", 2), ("nearly", 1)]:
        mark(inputs, student, day_number)
    act("all three", "Expel")
    act("nearly", "Talk")
    add_grades(inputs, "s", "DF", "all three")
    add_grades(inputs, "s", "F?C", "nearly")
    assert rows(
        inputs.run(risk.early_warning).dropna(), "student_id flag_count"
    ) == multiset(("all three", 3), ("nearly", 0), ("no data", 0))
