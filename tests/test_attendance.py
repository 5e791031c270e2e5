import random
from dataclasses import replace

from rollbook.queries import attendance
from rollbook.settings import DEFAULTS, AttendanceRules, MetricBand
from tests.support.inputs import multiset, day, rows, uri
from tests.support.school import enroll, mark, add_school_calendar


def test_teaching_event_on_any_calendar_marks_school_day(inputs):
    add_school_calendar(inputs, [1, 4])
    for day_number, events in {
        1: ["Holiday"],
        2: [],
        3: [uri("Teaching", "other.example")],
    }.items():
        inputs.add(
            "calendarDates",
            school=1,
            calendarCode="other",
            date=day(day_number),
            calendarEvents=events,
        )
    calendar_df = inputs.run(attendance.school_days)
    assert rows(calendar_df, "calendar_date is_school_day day_number") == multiset(
        (day(1), True, 1),
        (day(2), False, None),
        (day(3), False, None),
        (day(4), True, 2),
    )


def test_daily_attendance_has_one_row_per_day_using_highest_weight_event(inputs):
    add_school_calendar(inputs, [1, 2, 3, 4, 6, 7])
    enroll(inputs, "1", 1, 3)
    enroll(inputs, "1", 2, 6)
    enroll(inputs, "backwards", 4, 2)
    enroll(inputs, "no calendar", school=2)
    enroll(inputs, "voided", exitWithdrawTypeDescriptor=uri("No show"))
    for day_number, code in [
        (1, "Late"),
        (1, "Absent"),
        (1, "Ill"),
        (3, "Unmapped"),
        (5, "Absent"),
    ]:
        mark(inputs, "1", day_number, code)
    mark(inputs, "1", 2, uri("Late", "state.example"))
    mark(inputs, "1", 7)
    mark(inputs, "not enrolled", 1)
    columns = "calendar_date attendance_code is_absent excusal_status is_generated"
    assert rows(inputs.run(attendance.daily_attendance), columns) == multiset(
        (day(1), "Ill", 1, "With excuse", False),
        (day(2), "Late", 0.25, "No excuse", False),
        (day(3), "Unmapped", 0, None, False),
        (day(4), "In Attendance", 0, None, True),
        (day(6), "In Attendance", 0, None, True),
    )


def test_rate_equal_to_threshold_falls_in_lower_band(inputs):
    add_school_calendar(inputs, range(1, 21))
    for absences in (0, 1, 2, 4, 20):
        enroll(inputs, f"{absences} days")
        for day_index in range(absences):
            mark(inputs, f"{absences} days", day_index + 1)
    # Twenty absences of 0.1 must total exactly 2, which floating-point summation would miss.
    enroll(inputs, "tenths")
    enroll(inputs, "too new", first=2)
    for day_number in range(1, 21):
        mark(inputs, "tenths", day_number, "Tenth")
        mark(inputs, "too new", day_number)
    result_df = inputs.run(attendance.chronic_absence)
    assert rows(
        result_df, "student_id attendance_rate is_chronic level_numeric"
    ) == multiset(
        ("0 days", 100, False, 1),
        ("1 days", 95, False, 2),
        ("2 days", 90, True, 3),
        ("tenths", 90, True, 3),
        ("4 days", 80, True, 4),
        ("20 days", 0, True, 4),
        ("too new", 0, False, 4),
    )


def test_chronic_absence_report_applies_settings_and_writes_table(inputs, warehouse):
    add_school_calendar(inputs, [1, 2])
    for student in "abcd":
        enroll(inputs, student)
    mark(inputs, "a", 1)
    rules = AttendanceRules("Here", 50, 2, (MetricBand(-1, 50, 9, "Low", "red"),))
    settings = replace(DEFAULTS, attendance=rules)
    inputs.run(
        attendance.chronic_absence_report, settings=settings, root=warehouse.root.uri
    )
    report_df = warehouse.table("wh", "chronic_absence_report").read()
    assert rows(
        report_df, "level_numeric school_name chronic_students share_of_school"
    ) == multiset((9, None, 1, 0.25), (None, None, 0, 0.75))


def test_absence_streaks_span_gaps_and_end_at_partial_absence(inputs):
    add_school_calendar(inputs, [1, 2, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14])
    enroll(inputs, "1", 1, 5)
    enroll(inputs, "1", 7)
    for day_number in (1, 2, 5, 7, 9, 10, 12, 13, 14):
        mark(inputs, "1", day_number)
    mark(inputs, "1", 8, "Tenth")
    streaks_df = inputs.run(attendance.absence_streaks)
    assert rows(streaks_df, "start_date end_date days_missed is_ongoing") == multiset(
        (day(1), day(7), 4, False), (day(12), day(14), 3, True)
    )


def test_cumulative_attendance_matches_reference_on_random_input(inputs):
    rng, expected = random.Random(3), []
    school_days = sorted(rng.sample(range(1, 60), 40))
    add_school_calendar(inputs, school_days)
    for student in map(str, range(12)):
        enrollments = {rng.randrange(60): rng.randrange(70) for _ in range(3)}
        for entry_day, exit_day in enrollments.items():
            enroll(inputs, student, entry_day, exit_day)
        weight_by_day = {}
        for day_number in rng.choices(range(1, 60), k=20):
            code, weight = rng.choice([("Absent", 100), ("Tenth", 10), ("Late", 0)])
            mark(inputs, student, day_number, code)
            weight_by_day[day_number] = max(weight, weight_by_day.get(day_number, 0))
        enrolled_days = [
            n
            for n in school_days
            if any(start <= n <= end for start, end in enrollments.items())
        ]
        for day_count, day_number in enumerate(enrolled_days, 1):
            absent_hundredths = sum(
                weight_by_day.get(n, 0) for n in enrolled_days[:day_count]
            )
            is_chronic = day_count >= 20 and absent_hundredths >= 10 * day_count
            expected.append(
                (
                    student,
                    day(day_number),
                    day_count,
                    absent_hundredths / 100,
                    is_chronic,
                )
            )
    result_df = inputs.run(attendance.cumulative_attendance)
    columns = "student_id calendar_date days_enrolled days_absent is_chronic"
    assert rows(result_df, columns) == multiset(*expected)


def test_skipped_classes_count_only_fully_attended_school_days(inputs):
    add_school_calendar(inputs, range(1, 7))
    enroll(inputs, "1", 1, 5)
    mark(inputs, "1", 2, "Tenth")
    mark(inputs, "1", 3, "Late")
    inputs.add("sections", sectionIdentifier="math", school=1)
    for section in ("math", "unknown"):
        inputs.add(
            "studentSectionAssociations", student="1", section=section, beginDate=day(1)
        )
        for day_number in (1, 2, 3, 6):
            inputs.add(
                "studentSectionAttendanceEvents",
                student="1",
                section=section,
                eventDate=day(day_number),
                attendanceEventCategoryDescriptor="Absent",
            )
    columns = "section_id present_days skipped_days first_skipped last_skipped"
    assert rows(inputs.run(attendance.skipped_classes), columns) == multiset(
        ("math", 4, 2, day(1), day(3))
    )


def test_aggregates_absences_by_grading_period_and_excusal_status(inputs):
    add_school_calendar(inputs, range(1, 7))
    enroll(inputs, "1", first=3)
    for period, (begin, end) in enumerate(
        [(day(1), day(2)), (day(3), day(4)), (day(5), None)]
    ):
        inputs.add(
            "gradingPeriods",
            school=1,
            periodSequence=period,
            beginDate=begin,
            endDate=end,
        )
    for day_number, code in [
        (1, "Absent"),
        (4, "Absent"),
        (4, "Ill"),
        (5, "Absent"),
        (6, "Late"),
    ]:
        mark(inputs, "1", day_number, code)
    periods_df = inputs.run(attendance.attendance_by_grading_period)
    assert rows(periods_df, "period_sequence days_enrolled days_absent") == multiset(
        (1, 2, 1), (2, 2, 1)
    )
    assert rows(
        inputs.run(attendance.absence_by_excusal), "excusal_status days_absent"
    ) == multiset(("With excuse", 1), ("No excuse", 1))


def test_rolling_rate_pools_students_over_trailing_window(inputs):
    add_school_calendar(inputs, range(1, 5))
    enroll(inputs, "early", first=2)
    for student in "ab":
        enroll(inputs, student, first=3)
    mark(inputs, "early", 2)
    trend_df = inputs.run(attendance.school_attendance_trend, rolling_days=2)
    assert rows(
        trend_df, "calendar_date rolling_rate average_daily_attendance"
    ) == multiset((day(2), 0, 0), (day(3), 75, 1.5), (day(4), 100, 2))
