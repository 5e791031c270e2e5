"""Streaming jobs that maintain tables from raw rows and tombstones.

The state is one row per record and never expires, so it is stored in a table that reports can
query rather than in Spark's state store.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollbook.grain import RECORD_KEY, STUDENT_SCHOOL_KEY, collect_scopes
from rollbook.operators import attendance
from rollbook.operators.records import CHANGE_ORDER, build_change_log
from rollbook.operators.relational import deduplicate_by_max
from rollbook.plans.merge import upsert_records, read_stored_changes
from rollbook.runtime import materialize
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources.dataset import Warehouse
from rollbook.sources.location import Location
from rollbook.sources.schemas import ENVELOPE_SCHEMA
from rollbook.sources.table import ScopedTable
from rollbook.streaming.base import StreamOptions, start_foreach_batch, watch

ALERT_DAYS = 10


def read_raw_stream(folder: Location, options: StreamOptions) -> DataFrame:
    """Stream the Parquet files in ``folder`` using the raw envelope schema."""
    return watch(
        folder.spark, folder.literal, "parquet", ENVELOPE_SCHEMA, options
    ).select(*ENVELOPE_SCHEMA.names)


def stream_current_records(
    table: ScopedTable,
    raw_df: DataFrame,
    tombstones_df: DataFrame,
    options: StreamOptions,
) -> StreamingQuery:
    """Upsert the latest version or tombstone of each record into ``table``."""
    changes_df = build_change_log(raw_df, tombstones_df).select(
        *RECORD_KEY, *CHANGE_ORDER, "v"
    )
    return start_foreach_batch(
        changes_df,
        lambda batch_df: upsert_records(table, batch_df, CHANGE_ORDER),
        options,
    )


def read_current_documents(table: ScopedTable) -> DataFrame:
    """Read a table maintained by ``stream_current_records``, excluding tombstones."""
    return table.read().where("NOT is_tombstone").drop("is_tombstone")


def get_absence_totals_table(warehouse: Warehouse) -> ScopedTable:
    """Return the table maintained by ``stream_absence_totals``."""
    return warehouse.scoped_table("wh", "absence_totals")


def stream_absence_totals(
    warehouse: Warehouse,
    raw_df: DataFrame,
    tombstones_df: DataFrame,
    rules_df: DataFrame,
    options: StreamOptions,
    settings: Settings = DEFAULTS,
    alert_days: float = ALERT_DAYS,
) -> StreamingQuery:
    """Maintain each student's days absent and alert flag in ``wh/absence_totals``.

    Corrections and deletes must retract absences, which a running sum cannot do. Instead, the
    events are stored, and each micro-batch recomputes totals for the students that its events
    reference or previously referenced.
    """
    resource = settings.resource("studentSchoolAttendanceEvents")
    events_table = warehouse.scoped_table("build", "current_attendance_events")
    totals_table = get_absence_totals_table(warehouse)
    student_key = STUDENT_SCHOOL_KEY

    def process_batch(batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        scopes = collect_scopes(batch_df)
        if totals_table.exists() and not scopes:
            return
        history_df = (
            batch_df.unionByName(read_stored_changes(events_table, scopes))
            if events_table.exists()
            else batch_df
        )
        affected_df = materialize(
            history_df.join(batch_df, RECORD_KEY, "left_semi")
            .select(*student_key)
            .distinct()
        )
        current_df = _get_current_events(history_df, affected_df).dropna(
            subset=resource.key_columns
        )
        classified_df = attendance.classify_attendance(
            current_df, rules_df, settings.default_namespace
        )
        totals_df = attendance.absence_totals(classified_df, alert_days)
        if totals_table.exists():
            totals_df = totals_df.unionByName(
                totals_table.read_scopes(scopes).join(
                    affected_df, student_key, "left_anti"
                )
            )
        # Write totals before the upsert, so a retry can still find each event's previous student.
        totals_table.replace_scopes(scopes, totals_df)
        upsert_records(events_table, batch_df, CHANGE_ORDER)

    is_event = F.col("name") == resource.name
    changes_df = build_change_log(
        raw_df.where(is_event), tombstones_df.where(is_event), resource.key
    )
    return start_foreach_batch(
        changes_df.select(*RECORD_KEY, *CHANGE_ORDER, *resource.key_columns),
        process_batch,
        options,
    )


def _get_current_events(changes_df: DataFrame, students_df: DataFrame) -> DataFrame:
    """Return these students' current events, deduplicating only records that ever referenced them."""
    candidates_df = changes_df.join(students_df, STUDENT_SCHOOL_KEY, "left_semi")
    latest_df = deduplicate_by_max(
        changes_df.join(candidates_df, RECORD_KEY, "left_semi"),
        RECORD_KEY,
        CHANGE_ORDER,
    )
    return latest_df.where("NOT is_tombstone").join(
        students_df, STUDENT_SCHOOL_KEY, "left_semi"
    )
