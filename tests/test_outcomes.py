"""Tests for section, grade, assessment and discipline queries."""

from dataclasses import replace

import pytest

from rollbook.queries import assessments, discipline, grades, schools
from rollbook.settings import DEFAULTS, LetterGrade
from tests.support.inputs import multiset, day, rows, uri
from tests.support.school import enroll


def grade(inputs, student, *letters):
    for period, letter in enumerate(letters):
        inputs.add(
            "grades",
            student=student,
            section="s",
            periodSequence=period,
            letterGradeEarned=letter,
        )


def transcript(inputs, course, term, letter, credits, **kwargs):
    inputs.add(
        "courseTranscripts",
        student="1",
        course=course,
        schoolYear=2023,
        termSequence=term,
        finalLetterGradeEarned=letter,
        earnedCredits=credits,
        **kwargs,
    )


def result(inputs, student, assessment_id, administration_day, *scores):
    inputs.add(
        "studentAssessments",
        studentAssessmentIdentifier=str(len(inputs.tables["raw_outcomes"])),
        student=student,
        assessmentIdentifier=assessment_id,
        namespace="n",
        administrationDate=day(administration_day),
        scoreResults=[{"scoreName": "Points", "result": score} for score in scores],
    )


def test_co_teaching_and_reenrollment_do_not_cause_join_fanout(inputs):
    for staff, section in [
        ("b", "shared"),
        ("a", "shared"),
        ("a", "own"),
        ("c", "empty"),
    ]:
        inputs.add("staffSectionAssociations", staff=staff, section=section)
    for section, begin_day in [
        ("shared", 1),
        ("shared", 9),
        ("own", 1),
        ("unstaffed", 1),
    ]:
        inputs.add(
            "studentSectionAssociations",
            student="1",
            section=section,
            beginDate=day(begin_day),
        )
    assert rows(
        inputs.run(schools.section_roster), "section_id staff_ids staff_count"
    ) == multiset(
        ("shared", "a,b", 2),
        ("shared", "a,b", 2),
        ("own", "a", 1),
        ("unstaffed", None, 0),
    )
    columns = "staff_id sections cotaught_sections seats largest_section students"
    assert rows(inputs.run(schools.teacher_load), columns) == multiset(
        ("a", 2, 1, 2, 1, 1), ("b", 1, 1, 1, 1, 1), ("c", 1, 0, 0, 0, 0)
    )


def test_gpa_inclusion_depends_on_flags_not_points(inputs):
    grade(inputs, "mixed", " A ", "i", "CR", "nc", "Z", None)
    grade(inputs, "excluded", "p")
    columns = "student_id grade_count unmapped_count gpa_grade_count dorf_count gpa"
    assert rows(inputs.run(grades.gpa_summary), columns) == multiset(
        ("mixed", 6, 2, 2, 2, 2.0), ("excluded", 1, 0, 0, 0, None)
    )


def test_letter_scale_is_configurable(inputs):
    grade(inputs, "1", "E", "A")
    scale = (LetterGrade("e", 4.33, False, False),)
    points_df = inputs.run(
        grades.grade_points, settings=replace(DEFAULTS, letter_scale=scale)
    )
    assert rows(points_df, "letter_grade gpa_points") == multiset(
        ("e", 4.33), ("a", None)
    )
    with pytest.raises(ValueError, match="twice"):
        inputs.run(
            grades.grade_points, settings=replace(DEFAULTS, letter_scale=scale * 2)
        )


def test_cumulative_gpa_deduplicates_transcripts_and_is_not_mean_of_term_gpas(inputs):
    transcript(inputs, "art", 1, "F", 0, pull=9)
    transcript(inputs, "art", 1, "A", 1, year=2025)
    transcript(inputs, "math", 1, "A", "0.5")
    transcript(inputs, "math", 2, "D", None)
    columns = "term_sequence term_gpa cumulative_gpa cumulative_credits_earned"
    cumulative_df = inputs.run(grades.cumulative_record)
    assert rows(cumulative_df, columns) == multiset((1, 4, 4, 1.5), (2, 1, 3, 1.5))


def test_graduation_progress_uses_transcripts_as_of_each_year(inputs):
    requirement = {"academicSubjectDescriptor": uri("Math"), "credits": 2}
    for year in (2023, 2024, 2025):
        enroll(inputs, "1", graduationPlanName="Plan", year=year)
        inputs.add(
            "courses", courseCode="math", academicSubjectDescriptor="Math", year=year
        )
        inputs.add(
            "graduationPlans",
            graduationPlanName="Plan",
            totalRequiredCredits=3,
            creditsBySubjects=[requirement, requirement, {"credits": 99}],
            year=year,
        )
    transcript(inputs, "math", 1, "C", 1)
    transcript(inputs, "math", 1, "B", 2, year=2025)
    transcript(inputs, "unknown", 1, "B", 2)
    columns = "api_year credits_earned subjects_short is_complete"
    assert rows(inputs.run(grades.graduation_progress), columns) == multiset(
        (2023, 0, 1, False), (2024, 3, 1, False), (2025, 4, 0, True)
    )


def test_assessment_scores_use_max_valid_numeric_score(inputs):
    inputs.rules("assessment_scores", "math,n,Points,scale_score")
    result(inputs, "1", "math", 1, "99", "100", "NaN", "absent", None)
    result(inputs, "2", "unmapped", 1, "50")
    scores_df = inputs.run(assessments.assessment_scores)
    assert rows(scores_df, "student_id scale_score") == multiset(
        ("1", 100), ("2", None)
    )


def test_growth_uses_linear_regression_with_fallback_to_mean(inputs):
    inputs.rules(
        "assessment_scores", "line,n,Points,scale_score", "flat,n,Points,scale_score"
    )
    scores_by_student = {
        "a": ("line", 1, 3),
        "b": ("line", 3, 7),
        "c": ("flat", 0.1, 1),
        "d": ("flat", 0.1, 2),
    }
    for student, (assessment_id, first_score, last_score) in scores_by_student.items():
        result(inputs, student, assessment_id, 1, "0")
        result(inputs, student, assessment_id, 1, str(first_score))
        result(inputs, student, assessment_id, 200, str(last_score))
    result(inputs, "once", "line", 1, "50")
    growth_df = inputs.run(assessments.assessment_growth).select(
        "student_id", "expected_score"
    )
    assert dict(growth_df.collect()) == pytest.approx(
        {"a": 3, "b": 7, "c": 1.5, "d": 1.5}
    )


def test_any_role_outside_non_offender_list_sets_is_offender(inputs):
    roles_by_student = {
        "none": [None],
        "bystander": ["Victim", uri("Victim")],
        "both": ["Victim", "witness"],
    }
    for student, roles in roles_by_student.items():
        inputs.add(
            "studentDisciplineIncidentAssociations",
            student=student,
            incident="i",
            roles=roles,
        )
    classified_df = inputs.run(discipline.classify_participants)
    assert rows(classified_df, "student_id role_count is_offender") == multiset(
        ("none", 0, None), ("bystander", 1, False), ("both", 2, True)
    )


def test_most_severe_ranks_unmapped_codes_last_and_breaks_ties_by_lowest_code(inputs):
    inputs.rules("discipline_actions", "Talk,-5,,,,", "Essay,-5,,,,")
    inputs.add(
        "disciplineActions",
        disciplineActionIdentifier="x",
        student="1",
        incident="i",
        disciplines=["Talk", "Apology", "Essay", uri("Talk")],
    )
    inputs.add(
        "studentDisciplineIncidentAssociations",
        student="1",
        incident="i",
        behaviors=["b", "a"],
    )
    most_severe_df = inputs.run(discipline.most_severe)
    assert rows(most_severe_df, "kind code severity_order candidate_count") == multiset(
        ("action", "Essay", -5, 3), ("behavior", "a", None, 2)
    )
