"""Attendance and chronic absence queries."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.grain import STUDENT_SCHOOL_KEY, STUDENT_SECTION_KEY
from rollbook.operators import attendance, subgroups
from rollbook.plans.models import open_models
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources.dataset import Warehouse


def chronic_absence_report(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    root: str | None = None,
) -> DataFrame:
    """Write the main report: each school's student counts by band and chronic absence count."""
    models = open_models(spark, data_dir, settings)
    report_table = Warehouse.at(spark, root).table("wh", "chronic_absence_report")
    report_table.overwrite(
        attendance.count_students_per_band(
            models.chronic_absence, models.staged("schools")
        )
    )
    return report_table.read()


def school_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each school's calendar dates, with school days flagged and numbered."""
    return open_models(spark, data_dir, settings).school_days


def classify_attendance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return school attendance events with their absence weight and excusal status."""
    models = open_models(spark, data_dir, settings)
    return models.classified(models.staged("studentSchoolAttendanceEvents")).select(
        *STUDENT_SCHOOL_KEY,
        "event_date",
        "descriptor",
        "namespace",
        "attendance_code",
        "is_mapped",
        "is_absent",
        "excusal_status",
    )


def daily_attendance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one attendance row per student, school and enrolled school day."""
    return open_models(spark, data_dir, settings).daily_attendance


def section_attendance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one attendance row per student, section and school day."""
    attendance_df = open_models(spark, data_dir, settings).section_cards
    daily_df = attendance.daily_attendance(
        attendance_df,
        [*STUDENT_SECTION_KEY, "school_id"],
        settings.attendance.present_label,
    )
    return daily_df.select(
        *STUDENT_SECTION_KEY,
        "calendar_date",
        "school_id",
        "attendance_code",
        "is_absent",
        "is_generated",
    )


def chronic_absence(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the attendance rate, chronic absence flag and band per student and school."""
    return open_models(spark, data_dir, settings).chronic_absence


def cumulative_attendance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each student's running attendance and chronic absence status for each school day."""
    attendance_df = open_models(spark, data_dir, settings).school_cards
    return attendance.cumulative_attendance(attendance_df, settings.attendance)


def attendance_by_subgroup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate attendance per school, overall and by gender, grade, race and language status."""
    models = open_models(spark, data_dir, settings)
    totals = attendance.add_yearly_totals(models.school_cards, settings.attendance)
    return subgroups.compute_attendance_by_subgroup(totals, models.described_students())


def school_attendance_trend(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    rolling_days: int = 10,
) -> DataFrame:
    """Compute daily membership and attendance per school, with a rolling rate and running mean."""
    attendance_df = open_models(spark, data_dir, settings).school_cards
    return attendance.school_attendance_trend(attendance_df, rolling_days)


def attendance_by_grading_period(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate each student's attendance by grading period, as shown on a report card."""
    models = open_models(spark, data_dir, settings)
    return attendance.attendance_by_period(
        models.school_cards, models.staged("gradingPeriods")
    )


def absence_by_excusal(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down each student's absences by excusal status, to distinguish truancy from illness."""
    return attendance.absence_by_excusal(
        open_models(spark, data_dir, settings).school_cards
    )


def absence_streaks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, min_days: int = 3
) -> DataFrame:
    """Find streaks of consecutive school days absent, for truancy follow-up."""
    return attendance.absence_streaks(
        open_models(spark, data_dir, settings).school_cards, min_days
    )


def skipped_classes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find classes that students missed on days they were marked present at school."""
    models = open_models(spark, data_dir, settings)
    return attendance.skipped_classes(models.section_cards, models.school_cards)
