"""Letter grades, grade point averages, credits and progress towards graduation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.descriptors import code_of
from rollbook.grain import (
    SCHOOL_KEY,
    SCOPE_KEY,
    SECTION_KEY,
    STUDENT_KEY,
    CROSS_YEAR_STUDENT_KEY,
)
from rollbook.operators.crosswalks import apply_crosswalk
from rollbook.operators.enrollment import get_latest_enrollment
from rollbook.operators.records import RECORD_VERSION_ORDER
from rollbook.operators.relational import (
    deduplicate_by_max,
    create_literal_df,
    join_lookup,
    group_window,
    top_n_per_group,
)
from rollbook.operators.teaching import COURSE_KEY
from rollbook.settings import LetterGrade

_TERM_KEY = ["school_year", "term_sequence"]
_TRANSCRIPT_KEY = [*CROSS_YEAR_STUDENT_KEY, "course_code", *_TERM_KEY]
_PLAN_KEY = [*SCOPE_KEY, "plan_name"]


def build_grade_scale_table(
    spark: SparkSession, scale: Sequence[LetterGrade]
) -> DataFrame:
    """Build a rule table from a letter grade scale."""
    if len({grade.letter_grade for grade in scale}) < len(scale):
        raise ValueError("the letter scale lists a letter twice")
    indexed_grades = (
        (
            grade._replace(grade_sort_index=index)
            if grade.grade_sort_index is None
            else grade
        )
        for index, grade in enumerate(scale, 1)
    )
    return create_literal_df(
        spark,
        (grade._asdict() for grade in indexed_grades),
        "letter_grade string, gpa_points decimal(5, 3), exclude_from_gpa boolean, "
        "is_dorf boolean, grade_sort_index int",
    )


def grade_points(grades_df: DataFrame, scale_df: DataFrame) -> DataFrame:
    """Look up each row's ``letter`` in the grade scale after trimming and lowercasing it."""
    normalized_df = grades_df.withColumn("letter_grade", F.lower(F.trim("letter")))
    return apply_crosswalk(normalized_df, scale_df, {"letter_grade": "letter_grade"})


def _eligible_gpa_points() -> Column:
    return F.when(~F.col("exclude_from_gpa"), F.col("gpa_points"))


def _safe_mean(points: Column, count: Column) -> Column:
    return F.try_divide(points.cast("double"), count)


def gpa_summary(grade_points_df: DataFrame) -> DataFrame:
    """Compute each student's grade counts and unweighted GPA over the GPA-eligible grades."""
    return grade_points_df.groupBy(*STUDENT_KEY).agg(
        F.count("*").alias("grade_count"),
        F.count_if(~F.col("is_mapped")).alias("unmapped_count"),
        F.count_if(~F.col("exclude_from_gpa")).alias("gpa_grade_count"),
        F.count_if("is_dorf").alias("dorf_count"),
        _safe_mean(
            F.sum(_eligible_gpa_points()), F.count(_eligible_gpa_points())
        ).alias("gpa"),
    )


def cumulative_credits_and_gpa(
    transcripts_df: DataFrame, scale_df: DataFrame
) -> DataFrame:
    """Compute per-term and cumulative credits and GPA for each student across school years.

    Sources resend old transcripts every year, so only the latest year's version is used.
    """
    latest_df = deduplicate_by_max(
        transcripts_df, _TRANSCRIPT_KEY, ["api_year", *RECORD_VERSION_ORDER]
    )
    terms_df = (
        grade_points(latest_df, scale_df)
        .groupBy(*CROSS_YEAR_STUDENT_KEY, *_TERM_KEY)
        .agg(
            F.zeroifnull(F.sum("attempted_credits")).alias("attempted"),
            F.zeroifnull(F.sum("earned_credits")).alias("earned"),
            F.sum(_eligible_gpa_points()).alias("points"),
            F.count(_eligible_gpa_points()).alias("graded"),
        )
    )
    running_window = group_window(CROSS_YEAR_STUDENT_KEY).orderBy(*_TERM_KEY)
    return terms_df.select(
        *CROSS_YEAR_STUDENT_KEY,
        *_TERM_KEY,
        F.col("attempted").cast("double").alias("term_credits_attempted"),
        F.col("earned").cast("double").alias("term_credits_earned"),
        _safe_mean(F.col("points"), F.col("graded")).alias("term_gpa"),
        F.sum("earned")
        .over(running_window)
        .cast("double")
        .alias("cumulative_credits_earned"),
        _safe_mean(
            F.sum("points").over(running_window), F.sum("graded").over(running_window)
        ).alias("cumulative_gpa"),
    )


def graduation_progress(
    enrollments_df: DataFrame,
    plans_df: DataFrame,
    transcripts_df: DataFrame,
    courses_df: DataFrame,
) -> DataFrame:
    """Compare credits earned as of each year with the plan on the student's latest enrollment."""
    students_df = (
        get_latest_enrollment(enrollments_df)
        .where("plan_name IS NOT NULL")
        .select(*STUDENT_KEY, "plan_name")
    )
    subjects_df = courses_df.select(
        *COURSE_KEY, code_of("subject_descriptor").alias("subject")
    )
    earned_credits_df = (
        join_lookup(
            _credits_as_of_year(students_df, transcripts_df), subjects_df, COURSE_KEY
        )
        .groupBy(*STUDENT_KEY, "plan_name", "subject")
        .agg(F.zeroifnull(F.sum("earned_credits")).alias("credits"))
        .groupBy(*STUDENT_KEY, "plan_name")
        .agg(
            F.sum("credits").alias("earned"),
            F.map_from_entries(
                F.collect_list(
                    F.when(F.isnotnull("subject"), F.struct("subject", "credits"))
                )
            ).alias("earned_in"),
        )
    )

    def get_unmet_subject(requirement: Column) -> Column:
        subject = code_of(requirement["subject_descriptor"])
        earned_credits = F.coalesce(F.try_element_at("earned_in", subject), F.lit(0))
        return F.when(
            F.coalesce(requirement["credits"], F.lit(0)) > earned_credits, subject
        )

    unmet_subjects = F.array_distinct(
        F.array_compact(F.transform("subject_credits", get_unmet_subject))
    )
    requirements_df = plans_df.select(
        *_PLAN_KEY,
        F.zeroifnull("required_credits").alias("required"),
        "subject_credits",
    )
    return (
        join_lookup(earned_credits_df, requirements_df, _PLAN_KEY, "inner")
        .withColumn("subjects_short", F.size(unmet_subjects).cast("bigint"))
        .selectExpr(
            *STUDENT_KEY,
            "plan_name",
            "CAST(required AS DOUBLE) AS credits_required",
            "CAST(earned AS DOUBLE) AS credits_earned",
            "subjects_short",
            "subjects_short = 0 AND earned >= required AS is_complete",
        )
    )


def _credits_as_of_year(students_df: DataFrame, transcripts_df: DataFrame) -> DataFrame:
    """Point-in-time join each student-year to the transcript versions in effect that year.

    Each student-year also gets a row with null credits, so those without transcripts are kept.
    """
    next_version_year = F.lead("api_year").over(
        group_window(_TRANSCRIPT_KEY).orderBy("api_year")
    )
    versions_df = transcripts_df.select(
        *CROSS_YEAR_STUDENT_KEY,
        "course_code",
        "earned_credits",
        F.col("api_year").alias("sent_in"),
        next_version_year.alias("resent_in"),
    )
    is_effective = F.expr(
        "sent_in <= api_year AND (resent_in IS NULL OR resent_in > api_year)"
    )
    joined_df = students_df.join(versions_df, CROSS_YEAR_STUDENT_KEY).where(
        is_effective
    )
    return joined_df.unionByName(students_df, allowMissingColumns=True)


def course_failure_ranking(
    grade_points_df: DataFrame, sections_df: DataFrame, top_n: int, min_grades: int
) -> DataFrame:
    """Return each school's ``top_n`` courses by rate of D and F grades.

    ``sections_df`` is the output of ``section_courses``. Grades are pre-aggregated per section
    before the join.
    """
    section_counts_df = (
        grade_points_df.where("is_mapped")
        .groupBy(*SECTION_KEY)
        .agg(F.count("*").alias("grades"), F.count_if("is_dorf").alias("dorfs"))
    )
    course_rates_df = (
        section_counts_df.join(
            sections_df.where("course_code IS NOT NULL"), SECTION_KEY
        )
        .groupBy(*SCHOOL_KEY, "course_code")
        .agg(F.sum("grades").alias("grade_count"), F.sum("dorfs").alias("dorf_count"))
        .where(F.col("grade_count") >= min_grades)
        .withColumn("dorf_rate", F.expr("dorf_count / grade_count"))
    )
    return top_n_per_group(
        course_rates_df,
        SCHOOL_KEY,
        "dorf_rate DESC, course_code",
        top_n,
        "failure_rank",
    )
