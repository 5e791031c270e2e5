"""School days, attendance events, and the metrics derived from them.

Most sources report only absences, so present days must be generated: about 180 rows per student.
To avoid shuffling those rows, the transformations operate on *attendance cards*, which have one
row per student and school (or section) with three collection columns:

``days``
    the school days on which the student was enrolled, in date order;
``marks``
    the absence weight and ``position`` in ``days`` of each enrolled day that has an event;
``events``
    a map from date to the highest-weight event. Spark prunes this column from reports that only
    need weights.

Dates are unique within each collection, so its size is bounded by the calendar rather than the
event count. Only daily-grain reports explode the collections, and they do so last. Weights are
integer ``hundredths`` of a day, which keeps sums exact for threshold comparisons.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.descriptors import code_of, extract_namespace
from rollbook.grain import (
    SCHOOL_KEY,
    SECTION_KEY,
    STUDENT_SCHOOL_KEY,
    STUDENT_SECTION_KEY,
)
from rollbook.operators.crosswalks import apply_crosswalk, add_metric_band
from rollbook.operators.relational import (
    prevent_pushdown,
    join_lookup,
    group_window,
    union_all,
)
from rollbook.runtime import get_shuffle_partitions, compute_task_count
from rollbook.settings import AttendanceRules

# A write task buffers all of its daily rows to sort them by output partition.
_DAYS_PER_TASK = 750_000


def school_days(
    calendar_dates: DataFrame, rules: DataFrame, default_namespace: str
) -> DataFrame:
    """Return one row per school and date, with a school day flag and sequential day number.

    A date is a school day if any of the school's calendars has an instructional event on it.
    """
    events = calendar_dates.select(
        *SCHOOL_KEY,
        "calendar_date",
        F.explode_outer("calendar_events").alias("descriptor"),
    )
    mapped = apply_crosswalk(
        _split_descriptor(events, "code", default_namespace),
        rules,
        {"namespace": "namespace", "code": "calendar_event_descriptor"},
    )
    dates = mapped.groupBy(*SCHOOL_KEY, "calendar_date").agg(
        (F.count_if("is_school_day") > 0).alias("is_school_day")
    )
    running_count = F.count_if("is_school_day").over(
        group_window(SCHOOL_KEY).orderBy("calendar_date")
    )
    return dates.withColumn(
        "day_number", F.when(F.col("is_school_day"), running_count.cast("int"))
    )


def classify_attendance(
    events: DataFrame, rules: DataFrame, default_namespace: str
) -> DataFrame:
    """Add each event's code, absence weight and excusal status. Unmapped codes get zero weight."""
    mapped = apply_crosswalk(
        _split_descriptor(events, "attendance_code", default_namespace),
        rules.withColumnRenamed("attendance_excusal_status", "excusal_status"),
        {"namespace": "namespace", "attendance_code": "attendance_event_descriptor"},
    )
    hundredths = F.expr("coalesce(CAST(is_absent * 100 AS BIGINT), 0)")
    return mapped.withColumns({"hundredths": hundredths, "is_absent": hundredths / 100})


def _split_descriptor(
    df: DataFrame, code_column: str, default_namespace: str
) -> DataFrame:
    return df.withColumns(
        {
            "namespace": extract_namespace("descriptor", default_namespace),
            code_column: code_of("descriptor"),
        }
    )


def school_cards(
    enrollments: DataFrame, days: DataFrame, events: DataFrame
) -> DataFrame:
    """Build one card per student and school from enrollments, school days and classified events."""
    spells = enrollments.withColumnsRenamed(
        {"entry_date": "begin_date", "exit_date": "end_date"}
    )
    return _populate_cards(
        _group_spells_and_events(spells, events, STUDENT_SCHOOL_KEY), days
    )


def section_cards(
    section_spells: DataFrame, sections: DataFrame, days: DataFrame, events: DataFrame
) -> DataFrame:
    """Build one card per student and section, using the calendar of the section's school."""
    base_cards = _group_spells_and_events(section_spells, events, STUDENT_SECTION_KEY)
    schools = sections.select(*SECTION_KEY, "school_id")
    return _populate_cards(join_lookup(base_cards, schools, SECTION_KEY), days)


def _group_spells_and_events(
    spells: DataFrame, events: DataFrame, keys: Sequence[str]
) -> DataFrame:
    top_event = F.expr(
        "max(struct(hundredths, attendance_code, namespace, excusal_status))"
    )
    is_event = F.isnull("spell")
    # Staged spells are unique by begin date, so a card gets at most two rows per date.
    # Fix the partition count, as Spark would size partitions by cards rather than exploded days.
    # Grouping by school or section first keeps identical calendars adjacent for better compression.
    return (
        union_all(
            [spells.selectExpr(*keys, "struct(begin_date, end_date) AS spell"), events]
        )
        .repartition(get_shuffle_partitions(spells.sparkSession), *keys)
        .groupBy(*reversed(keys), "event_date", "spell")
        .agg(F.max("hundredths").alias("hundredths"), top_event.alias("event"))
        .groupBy(*reversed(keys))
        .agg(
            F.collect_list("spell").alias("spells"),
            F.collect_list(
                F.when(is_event, F.struct("event_date", "hundredths"))
            ).alias("marks"),
            F.collect_list(F.when(is_event, F.struct("event_date", "event"))).alias(
                "events"
            ),
        )
    )


def _populate_cards(base_cards: DataFrame, days: DataFrame) -> DataFrame:
    def enrolled_sql(start: str, end: str) -> str:
        covers_range = (
            f"spell.begin_date <= {start} AND {end} <= coalesce(spell.end_date, {end})"
        )
        return f"exists(spells, spell -> {covers_range})"

    calendars = (
        days.where("is_school_day")
        .groupBy(*SCHOOL_KEY)
        .agg(F.sort_array(F.collect_list("calendar_date")).alias("calendar"))
    )
    # Fast path: most students are enrolled all year, so the per-day check can be skipped.
    enrolled_all_year = enrolled_sql(
        "element_at(calendar, 1)", "element_at(calendar, -1)"
    )
    enrolled_days = f"IF({enrolled_all_year}, calendar, filter(calendar, day -> {enrolled_sql('day', 'day')}))"
    indexed_marks = """transform(marks, mark -> struct(
        mark.event_date, mark.hundredths, INT(array_position(days, mark.event_date)) AS position
    ))"""
    # An outer join keeps Spark from broadcasting the cards to the few tasks that hold calendars.
    return (
        join_lookup(base_cards, calendars, SCHOOL_KEY)
        .withColumn("days", prevent_pushdown(F.expr(enrolled_days)))
        .where("size(days) > 0")
        .withColumn(
            "marks",
            prevent_pushdown(
                F.expr(f"filter({indexed_marks}, mark -> mark.position > 0)")
            ),
        )
        .withColumn("events", F.map_from_entries("events"))
        .drop("spells", "calendar")
    )


def repartition_cards(cards: DataFrame) -> DataFrame:
    """Range-partition stored school cards by scope, sizing partitions by total day count.

    Daily rows compress so well that a partition sized by shuffle bytes would hold many millions.
    """
    total_days = cards.select(F.zeroifnull(F.sum(F.size("days")))).first()[0]
    num_partitions = compute_task_count(cards.sparkSession, total_days, _DAYS_PER_TASK)
    return cards.repartitionByRange(num_partitions, *STUDENT_SCHOOL_KEY)


def sum_absence_hundredths(condition: str = "true") -> Column:
    """Sum a card's absence weights, filtered by ``condition``, a SQL predicate on ``mark``."""
    return F.expr(
        f"aggregate(marks, 0L, (total, mark) -> total + IF({condition}, mark.hundredths, 0))"
    )


def attendance_rate(days: Column, hundredths: Column) -> Column:
    """Return the percentage of days attended.

    Uses a single division of two exact integers, so a rate exactly on a threshold compares equal.
    """
    return (days * 100 - hundredths) / days


def daily_attendance(
    cards: DataFrame, keys: Sequence[str], present_label: str
) -> DataFrame:
    """Explode cards to one row per day. Days without an event become generated present days."""
    return (
        cards.select(*keys, "events", F.explode_outer("days").alias("calendar_date"))
        .withColumn("event", F.try_element_at("events", "calendar_date"))
        .select(
            *keys,
            "calendar_date",
            F.coalesce("event.attendance_code", F.lit(present_label)).alias(
                "attendance_code"
            ),
            F.expr("coalesce(event.hundredths, 0) / 100 AS is_absent"),
            "event.excusal_status",
            F.isnull("event").alias("is_generated"),
        )
    )


def add_yearly_totals(cards: DataFrame, rules: AttendanceRules) -> DataFrame:
    """Add each card's days enrolled and absent, attendance rate and chronic flag."""
    totals = cards.withColumns(
        {
            "days_enrolled": F.size("days").cast("bigint"),
            "hundredths": sum_absence_hundredths(),
        }
    )
    return totals.withColumns(_attendance_metrics(rules))


def chronic_absence(cards: DataFrame, rules: AttendanceRules) -> DataFrame:
    """Return yearly attendance, the chronic flag and the attendance band per student and school."""
    totals = add_yearly_totals(cards, rules).select(
        *STUDENT_SCHOOL_KEY,
        "days_enrolled",
        "days_absent",
        "attendance_rate",
        "is_chronic",
    )
    return add_metric_band(totals, "attendance_rate", rules.bands)


def cumulative_attendance(cards: DataFrame, rules: AttendanceRules) -> DataFrame:
    """Compute the ``chronic_absence`` metrics as of each of the student's enrolled days."""
    # In a single pass over a card's marks, add each weight to its own day and all later days.
    running_totals = F.expr("""aggregate(
            sort_array(filter(marks, mark -> mark.hundredths != 0)),
            array_repeat(0L, size(days)),
            (totals, mark) -> concat(
                slice(totals, 1, mark.position - 1),
                array_repeat(
                    element_at(totals, -1) + mark.hundredths, size(days) - mark.position + 1
                )
            )
        )""")
    metrics = _attendance_metrics(rules)
    return (
        cards.withColumn("totals", running_totals)
        .selectExpr(
            *STUDENT_SCHOOL_KEY,
            "totals",
            "posexplode_outer(days) AS (index, calendar_date)",
        )
        .selectExpr("*", "index + 1L AS days_enrolled", "totals[index] AS hundredths")
        .withColumns(metrics)
        .select(*STUDENT_SCHOOL_KEY, "calendar_date", "days_enrolled", *metrics)
    )


def _attendance_metrics(rules: AttendanceRules) -> dict[str, Column]:
    days = F.col("days_enrolled")
    hundredths = F.col("hundredths")
    rate = attendance_rate(days, hundredths)
    return {
        "days_absent": hundredths / 100,
        "attendance_rate": rate,
        "is_chronic": (rate <= rules.chronic_threshold)
        & (days >= rules.chronic_min_days),
    }


def count_students_per_band(chronic_df: DataFrame, schools: DataFrame) -> DataFrame:
    """Count all and chronically absent students per school and band, with each band's share."""
    band_counts = chronic_df.groupBy(*SCHOOL_KEY, "level_numeric", "level_label").agg(
        F.count("*").alias("students"),
        F.count_if("is_chronic").alias("chronic_students"),
    )
    share = F.col("students") / F.sum("students").over(group_window(SCHOOL_KEY))
    return band_counts.join(
        schools.select(*SCHOOL_KEY, "school_name"), SCHOOL_KEY, "left"
    ).select(
        *SCHOOL_KEY,
        "level_numeric",
        "level_label",
        "school_name",
        "students",
        "chronic_students",
        share.alias("share_of_school"),
    )


def school_attendance_trend(cards: DataFrame, rolling_days: int) -> DataFrame:
    """Compute enrollment, attendance, a rolling rate and the average to date per school and day."""
    # Exploded days are aggregated map-side, so only per-school daily totals are shuffled.
    totals = (
        cards.withColumn(
            "weight_on", F.map_from_arrays("marks.event_date", "marks.hundredths")
        )
        .select(
            *SCHOOL_KEY, "weight_on", F.explode_outer("days").alias("calendar_date")
        )
        .groupBy(*SCHOOL_KEY, "calendar_date")
        .agg(
            F.count("*").alias("students_enrolled"),
            F.expr(
                "coalesce(sum(try_element_at(weight_on, calendar_date)), 0) AS hundredths"
            ),
        )
    )
    students = F.col("students_enrolled")
    hundredths = F.col("hundredths")
    date_window = group_window(SCHOOL_KEY).orderBy("calendar_date")
    rolling_window = date_window.rowsBetween(1 - rolling_days, Window.currentRow)
    rolling_rate = attendance_rate(
        F.sum(students).over(rolling_window), F.sum(hundredths).over(rolling_window)
    )
    return totals.select(
        *SCHOOL_KEY,
        "calendar_date",
        "students_enrolled",
        (hundredths / 100).alias("absences"),
        attendance_rate(students, hundredths).alias("attendance_rate"),
        rolling_rate.alias("rolling_rate"),
        (F.avg(students * 100 - hundredths).over(date_window) / 100).alias(
            "average_daily_attendance"
        ),
    )


def attendance_by_period(cards: DataFrame, periods: DataFrame) -> DataFrame:
    """Compute attendance per student, school and grading period with at least one enrolled day."""

    def in_period_sql(day: str) -> str:
        return f"{day} BETWEEN begin_date AND coalesce(end_date, {day})"

    period_ranges = periods.select(
        *SCHOOL_KEY, "period_sequence", "begin_date", "end_date"
    )
    days_enrolled = F.expr(f"BIGINT(size(filter(days, day -> {in_period_sql('day')})))")
    return (
        join_lookup(cards, period_ranges, SCHOOL_KEY)
        .withColumn("days_enrolled", prevent_pushdown(days_enrolled))
        .where("days_enrolled > 0")
        .withColumn(
            "hundredths", sum_absence_hundredths(in_period_sql("mark.event_date"))
        )
        .select(
            *STUDENT_SCHOOL_KEY,
            "period_sequence",
            "days_enrolled",
            (F.col("hundredths") / 100).alias("days_absent"),
            attendance_rate(F.col("days_enrolled"), F.col("hundredths")).alias(
                "attendance_rate"
            ),
        )
    )


def absence_by_excusal(cards: DataFrame) -> DataFrame:
    """Split each student's days absent by the excusal status of the day's highest-weight event."""
    absences = F.expr(
        "transform(filter(marks, mark -> mark.hundredths > 0), mark -> events[mark.event_date])"
    )
    share = F.col("hundredths") / F.sum("hundredths").over(
        group_window(STUDENT_SCHOOL_KEY)
    )
    return (
        cards.select(*STUDENT_SCHOOL_KEY, F.inline(absences))
        .groupBy(*STUDENT_SCHOOL_KEY, "excusal_status")
        .agg(F.sum("hundredths").alias("hundredths"))
        .withColumns(
            {"days_absent": F.col("hundredths") / 100, "share_of_absence": share}
        )
        .drop("hundredths")
    )


def absence_streaks(cards: DataFrame, min_days: int) -> DataFrame:
    """Find streaks of full-day absences spanning at least ``min_days`` consecutive enrolled days."""
    missed_positions = F.expr(
        "sort_array(filter(marks, mark -> mark.hundredths >= 100).position)"
    )
    # A streak starts where the previous day was not missed and ends where the next day was not.
    streaks = F.arrays_zip(
        F.expr(
            "array_except(missed, transform(missed, position -> position + 1)) AS start"
        ),
        F.expr(
            "array_except(missed, transform(missed, position -> position - 1)) AS stop"
        ),
    )
    return (
        cards.withColumn("missed", missed_positions)
        .select(*STUDENT_SCHOOL_KEY, "days", F.inline(streaks))
        .selectExpr(
            *STUDENT_SCHOOL_KEY,
            "element_at(days, start) AS start_date",
            "element_at(days, stop) AS end_date",
            "CAST(stop - start + 1 AS BIGINT) AS days_missed",
            "stop = size(days) AS is_ongoing",
        )
        .where(F.col("days_missed") >= min_days)
    )


def skipped_classes(
    section_cards_df: DataFrame, school_cards_df: DataFrame
) -> DataFrame:
    """Summarize section absences on days when the student was fully present at school."""
    present_days = school_cards_df.selectExpr(
        *STUDENT_SCHOOL_KEY,
        "array_except(days, filter(marks, mark -> mark.hundredths != 0).event_date) AS at_school",
    )
    missed_dates = F.expr("filter(marks, mark -> mark.hundredths > 0).event_date")
    return (
        join_lookup(
            section_cards_df.where(F.size(missed_dates) > 0),
            present_days,
            STUDENT_SCHOOL_KEY,
        )
        .withColumn(
            "skipped", prevent_pushdown(F.array_intersect("at_school", missed_dates))
        )
        .where("size(skipped) > 0")
        .selectExpr(
            *STUDENT_SECTION_KEY,
            "CAST(size(array_intersect(days, at_school)) AS BIGINT) AS present_days",
            "CAST(size(skipped) AS BIGINT) AS skipped_days",
            "array_min(skipped) AS first_skipped",
            "array_max(skipped) AS last_skipped",
        )
    )


def absence_totals(events: DataFrame, alert_days: float) -> DataFrame:
    """Sum days absent per student and school from classified events alone, with an alert flag."""
    days_absent = F.sum("hundredths") / 100
    return (
        events.where("hundredths > 0")
        .groupBy(*STUDENT_SCHOOL_KEY, "event_date")
        .agg(F.max("hundredths").alias("hundredths"))
        .groupBy(*STUDENT_SCHOOL_KEY)
        .agg(
            days_absent.alias("days_absent"),
            F.max("event_date").alias("last_absent_date"),
            (days_absent >= alert_days).alias("needs_alert"),
        )
    )
