"""Change data capture (CDC) over record versions and tombstones.

Each pull delivers new versions of changed records and tombstones for deleted ones. The current
state is determined by pull order, never by load order. Change versions take precedence when the
source provides them, because one pull may contain both a delete and a subsequent upsert, and a
delayed feed delivers old changes late.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.payload import Field, project_records
from rollbook.grain import RECORD_KEY
from rollbook.operators.relational import deduplicate_by_max, group_window, union_all

RECORD_VERSION_ORDER = ["pull_timestamp", "filename", "file_row_number"]

# A tombstone takes precedence within its pull; an upsert from a later pull restores the record.
CHANGE_ORDER = ["pull_timestamp", "is_tombstone", "filename", "file_row_number"]


def build_change_log(
    raw: DataFrame, tombstones: DataFrame, fields: Sequence[Field] = ()
) -> DataFrame:
    """Union upserts and tombstones, with ``record_id``, ``fields`` and ``is_tombstone`` columns.

    Rows without a record id are dropped. Also supports streaming DataFrames.
    """
    upserts = project_records(raw, fields).withColumn("is_tombstone", F.lit(False))
    deletes = project_records(tombstones).withColumn("is_tombstone", F.lit(True))
    return union_all([upserts, deletes])


def current_records(
    raw: DataFrame, tombstones: DataFrame, fields: Sequence[Field] = ()
) -> DataFrame:
    """Return the latest version of each record, excluding deleted records.

    Tombstones are deduplicated together with upserts, so applying deletes needs no extra join.
    """
    changes = build_change_log(raw, tombstones, fields)
    return get_latest_changes(changes, RECORD_KEY).where("NOT is_tombstone")


def get_latest_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's last change in pull order, among its max-version and unversioned rows."""
    if "change_version" in changes.columns:
        versioned = changes.where("change_version IS NOT NULL")
        latest_versioned = deduplicate_by_max(
            versioned, keys, ["change_version", *CHANGE_ORDER]
        )
        changes = latest_versioned.union(changes.where("change_version IS NULL"))
    return deduplicate_by_max(changes, keys, CHANGE_ORDER)


def latest_change_agg(changes: DataFrame, change: Column) -> Column:
    """Build the aggregate form of ``get_latest_changes``, for structs that sort in pull order."""
    if "change_version" not in changes.columns:
        return F.max(change)
    is_versioned = F.isnotnull("change_version") & change.isNotNull()
    latest_versioned = F.max(
        F.when(is_versioned, F.struct("change_version", change.alias("change")))
    )
    return F.greatest(latest_versioned["change"], F.max(F.when(~is_versioned, change)))


def get_active_versions(raw: DataFrame, tombstones: DataFrame) -> DataFrame:
    """Return ``change_version`` and ``changes_loaded`` for each active record in a raw store."""
    changes = build_change_log(raw, tombstones)
    records = changes.groupBy(*reversed(RECORD_KEY)).agg(
        latest_change_agg(changes, F.struct(*CHANGE_ORDER, "change_version")).alias(
            "last"
        ),
        F.count("*").alias("changes_loaded"),
    )
    active_records = records.where("NOT last.is_tombstone")
    return active_records.select(*RECORD_KEY, "last.change_version", "changes_loaded")


def get_latest_version(raw: DataFrame, tombstones: DataFrame) -> DataFrame:
    """Return each record's version count, deletion status and latest version's file location."""
    changes = build_change_log(raw, tombstones)
    is_upsert = ~F.col("is_tombstone")
    order_columns = [
        name for name in (*CHANGE_ORDER, "change_version") if name in changes.columns
    ]
    records = (
        changes.select(*reversed(RECORD_KEY), *order_columns)
        .distinct()
        .groupBy(*reversed(RECORD_KEY))
        .agg(
            latest_change_agg(
                changes, F.when(is_upsert, F.struct(*RECORD_VERSION_ORDER))
            ).alias("newest"),
            F.count_if(is_upsert).alias("copies"),
            latest_change_agg(
                changes, F.struct("pull_timestamp", "is_tombstone")
            ).alias("last"),
        )
    )
    return records.where("copies > 0").selectExpr(
        *RECORD_KEY,
        "newest.filename",
        "newest.file_row_number",
        "newest.pull_timestamp",
        "copies",
        "last.is_tombstone AS is_deleted",
    )


def summarize_tombstones(tombstones: DataFrame) -> DataFrame:
    """Return the count and the first and last pull timestamps of each record's tombstones."""
    return (
        project_records(tombstones)
        .groupBy(*RECORD_KEY)
        .agg(
            F.count("*").alias("tombstones"),
            F.min("pull_timestamp").alias("first_deleted_at"),
            F.max("pull_timestamp").alias("last_deleted_at"),
        )
    )


def build_record_history(
    changes: DataFrame, tracked_columns: Mapping[str, Column]
) -> DataFrame:
    """Build SCD Type 2 history: one row per period a record existed with unchanged tracked values.

    ``changes`` comes from ``build_change_log``. It is first deduplicated to one row per record and
    pull, so a record's window grows with the number of pulls rather than the number of raw rows.
    """
    tracked_values = F.struct(
        *(column.alias(name) for name, column in tracked_columns.items())
    )
    record_window = group_window(RECORD_KEY).orderBy("pull_timestamp")
    state_changes = (
        get_latest_changes(changes, [*RECORD_KEY, "pull_timestamp"])
        .withColumn("state", F.when(~F.col("is_tombstone"), tracked_values))
        .withColumn("state_before", F.lag("state").over(record_window))
        .where("state IS DISTINCT FROM state_before")
    )
    periods = state_changes.withColumns(
        {
            "version_number": F.count("state").over(record_window),
            "valid_from": F.col("pull_timestamp"),
            "valid_to": F.lead("pull_timestamp").over(record_window),
        }
    )
    return periods.where("state IS NOT NULL").select(
        *RECORD_KEY, "version_number", "state.*", "valid_from", "valid_to"
    )


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return added, removed and changed keys, with the old and new values of ``value_column``."""
    before = old_df.selectExpr(
        *keys, f"{value_column} AS old_{value_column}", "true AS in_old"
    )
    after = new_df.selectExpr(
        *keys, f"{value_column} AS new_{value_column}", "true AS in_new"
    )
    change_type = (
        F.when(F.isnull("in_old"), "added")
        .when(F.isnull("in_new"), "removed")
        .when(~F.equal_null(f"old_{value_column}", f"new_{value_column}"), "changed")
    )
    return (
        before.join(after, list(keys), "full")
        .select(
            *keys,
            change_type.alias("change_type"),
            f"old_{value_column}",
            f"new_{value_column}",
        )
        .where("change_type IS NOT NULL")
    )
