"""Helpers for adding calendars, enrollments and attendance events to test inputs."""

from collections.abc import Iterable

from tests.support.inputs import InputBuilder, day, uri


def add_school_calendar(
    inputs: InputBuilder, days: Iterable[int], school: int = 1, **kwargs
) -> None:
    """Add a school's calendar, plus default calendar and attendance rules if not yet defined."""
    if not any(
        line["rule_table"] == "calendar_events" for line in inputs.tables["rule_lines"]
    ):
        inputs.rules("calendar_events", "uri://core.example/,Teaching,TRUE")
        inputs.rules(
            "attendance_events",
            "uri://core.example/,Absent,1,No excuse",
            "uri://core.example/,Ill,1,With excuse",
            "uri://core.example/,Tenth,0.1,",
            "uri://core.example/,Late,0,",
            "uri://state.example/,Late,0.25,No excuse",
        )
    for day_number in days:
        inputs.add(
            "calendarDates",
            school=school,
            calendarCode="main",
            date=day(day_number),
            calendarEvents=[uri("Teaching")],
            **kwargs,
        )


def enroll(
    inputs: InputBuilder, student: str, first=1, last=None, school=1, **kwargs
) -> dict:
    return inputs.add(
        "studentSchoolAssociations",
        student=student,
        school=school,
        entryDate=day(first),
        exitWithdrawDate=None if last is None else day(last),
        **kwargs,
    )


def mark(
    inputs: InputBuilder,
    student: str,
    day_number: int,
    code="Absent",
    school=1,
    **kwargs
) -> dict:
    return inputs.add(
        "studentSchoolAttendanceEvents",
        student=student,
        school=school,
        eventDate=day(day_number),
        attendanceEventCategoryDescriptor=code,
        **kwargs,
    )
