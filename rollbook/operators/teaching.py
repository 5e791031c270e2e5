"""Section rosters, staff assignments and teacher load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.dates import range_contains
from rollbook.functions.descriptors import code_of
from rollbook.grain import (
    SCHOOL_KEY,
    SCOPE_KEY,
    SECTION_KEY,
    STAFF_KEY,
    STUDENT_SECTION_KEY,
)
from rollbook.operators.relational import deduplicate_by_max, join_lookup, union_all
from rollbook.runtime import materialize

COURSE_KEY = [*SCOPE_KEY, "course_code"]
_SESSION_KEY = [*SCHOOL_KEY, "session_name"]
_OFFERING_KEY = [*_SESSION_KEY, "local_course_code"]


def section_courses(sections: DataFrame, offerings: DataFrame) -> DataFrame:
    """Return each section's school and session, with the course code from its offering."""
    return join_lookup(
        sections, offerings.select(*_OFFERING_KEY, "course_code"), _OFFERING_KEY
    ).select(*SECTION_KEY, "school_id", "session_name", "course_code")


def section_roster(
    student_sections: DataFrame,
    sections: DataFrame,
    courses: DataFrame,
    sessions: DataFrame,
    staff_sections: DataFrame,
) -> DataFrame:
    """Enrich each section enrollment with its course, session and teachers.

    ``sections`` is the output of ``section_courses``. Section attributes are joined first, so the
    enrollments, by far the largest input, go through one join and co-teaching causes no fan-out.
    """
    session_dates = sessions.selectExpr(
        *_SESSION_KEY, "begin_date AS session_begin", "end_date AS session_end"
    )
    teachers = staff_sections.groupBy(*SECTION_KEY).agg(
        F.array_join(F.sort_array(F.collect_list("staff_id")), ",").alias("staff_ids"),
        F.count("*").alias("staff_count"),
    )
    sections_with_titles = join_lookup(
        sections, courses.select(*COURSE_KEY, "course_title"), COURSE_KEY
    )
    section_details = join_lookup(
        sections_with_titles, session_dates, _SESSION_KEY
    ).join(teachers, SECTION_KEY, "full")
    return join_lookup(student_sections, section_details, SECTION_KEY).select(
        *STUDENT_SECTION_KEY,
        "begin_date",
        "end_date",
        "school_id",
        "session_name",
        "session_begin",
        "session_end",
        "course_code",
        "course_title",
        "staff_ids",
        F.coalesce("staff_count", F.lit(0)).alias("staff_count"),
    )


def get_active_staff_assignments(
    assignments: DataFrame, staff: DataFrame, employments: DataFrame, as_of_date: Column
) -> DataFrame:
    """Return staff assignments active on ``as_of_date``, with the latest active employment."""
    active_employments = employments.where(
        range_contains("hire_date", "end_date", as_of_date)
    )
    employers = deduplicate_by_max(
        active_employments, STAFF_KEY, ["hire_date", "org_id"]
    ).selectExpr(*STAFF_KEY, "org_id AS employer_org_id", "hire_date")
    staff_details = staff.select(*STAFF_KEY, "last_name").join(
        employers, STAFF_KEY, "full"
    )
    active_assignments = assignments.where(
        range_contains("begin_date", "end_date", as_of_date)
    )
    return join_lookup(active_assignments, staff_details, STAFF_KEY).select(
        *STAFF_KEY,
        "org_id",
        "begin_date",
        code_of("classification_descriptor").alias("classification"),
        "last_name",
        "employer_org_id",
        "hire_date",
    )


def compute_teacher_load(
    staff_sections: DataFrame, student_sections: DataFrame
) -> DataFrame:
    """Compute sections, co-taught sections, seats, largest section and students per teacher.

    The distinct student count is the size of the teacher's largest section plus the students who
    appear only in their other sections. This avoids a teacher-by-student join explosion on a very
    large section with many teachers.
    """
    teacher_sections = materialize(
        staff_sections.select(*SECTION_KEY, "staff_id").distinct()
    )
    enrollments = materialize(student_sections.select(*STUDENT_SECTION_KEY).distinct())
    section_sizes = (
        union_all([teacher_sections, enrollments])
        .groupBy(*SECTION_KEY)
        .agg(F.count("staff_id").alias("teachers"), F.count("student_id").alias("size"))
    )
    teacher_loads = materialize(
        join_lookup(teacher_sections, section_sizes, SECTION_KEY)
        .groupBy(*STAFF_KEY)
        .agg(
            F.count("*").alias("sections"),
            F.count_if(F.col("teachers") > 1).alias("cotaught_sections"),
            F.sum("size").alias("seats"),
            F.max("size").alias("largest_section"),
            F.max_by("section_id", "size").alias("largest_id"),
        )
    )
    other_sections = join_lookup(teacher_sections, teacher_loads, STAFF_KEY).where(
        "section_id != largest_id"
    )
    additional_student_counts = (
        join_lookup(enrollments, other_sections, SECTION_KEY, "inner")
        .selectExpr(*STAFF_KEY, "student_id", "largest_id AS section_id")
        .join(enrollments, STUDENT_SECTION_KEY, "left_anti")
        .groupBy(*STAFF_KEY)
        .agg(F.count_distinct("student_id").alias("further_students"))
    )
    return (
        teacher_loads.join(additional_student_counts, STAFF_KEY, "left")
        .withColumn(
            "students", F.expr("largest_section + coalesce(further_students, 0)")
        )
        .drop("largest_id", "further_students")
    )
