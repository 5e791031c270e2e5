"""Per-feed watermarks, backlog and run health metrics derived from the run log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.dates import utc_midnight
from rollbook.functions.naming import is_descriptor_list
from rollbook.grain import FEED_KEY
from rollbook.operators.relational import join_lookup, add_row_numbers

SUCCESS = "success"
FAILED = "failed"


def version_marks(run_log: DataFrame) -> DataFrame:
    """Return each feed's watermark: the highest change version reached by a successful pull."""
    successful_runs = run_log.where(F.col("status") == SUCCESS)
    return successful_runs.groupBy(*FEED_KEY).agg(
        F.max("max_version").alias("previous_version")
    )


def filter_new_changes(changes: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Keep changes above their feed's ``previous_version``, or all changes if it has none."""
    with_watermarks = join_lookup(changes, watermarks, FEED_KEY)
    return with_watermarks.where(
        "previous_version IS NULL OR change_version > previous_version"
    )


def compute_pull_backlog(
    changes: DataFrame, run_log: DataFrame, endpoints: DataFrame
) -> DataFrame:
    """Return the count and oldest timestamp of pending changes for each lagging feed.

    ``is_pulled`` distinguishes stalled feeds from those that routine pulls skip.
    """
    backlog = (
        filter_new_changes(changes, version_marks(run_log))
        .groupBy(*FEED_KEY, "previous_version")
        .agg(
            F.count("*").alias("waiting_changes"),
            F.min("changed_at").alias("waiting_since"),
        )
    )
    is_pulled = (
        F.expr("enabled AND (fetch_deletes OR NOT is_delete)") & ~is_descriptor_list()
    )
    return backlog.join(endpoints, "name", "left").select(
        *backlog.columns, F.coalesce(is_pulled, F.lit(False)).alias("is_pulled")
    )


def build_change_version_ledger(run_log: DataFrame) -> DataFrame:
    """Number each feed's successful pulls and return the change version range each covered."""
    successful_runs = run_log.where(F.col("status") == SUCCESS)
    pulls = successful_runs.select(
        "run_id", *FEED_KEY, "started_at", "max_version"
    ).dropna()
    numbered = add_row_numbers(
        pulls, FEED_KEY, ["started_at", "run_id"], track_max="max_version"
    )
    return numbered.selectExpr(
        "run_id",
        *FEED_KEY,
        "position AS pull_number",
        "earlier_max AS from_version",
        "max_version",
        "coalesce(max_version < earlier_max, false) AS went_back",
        "position = group_size AS is_latest",
    )


def compute_daily_health(run_log: DataFrame, max_duration_hours: int) -> DataFrame:
    """Count failed, long-running and unfinished runs per tenant and UTC day. Supports streaming."""
    status = F.col("status")
    duration_micros = F.unix_micros("finished_at") - F.unix_micros("started_at")
    return (
        run_log.where("started_at IS NOT NULL")
        .groupBy("tenant_code", utc_midnight("started_at").alias("window_start"))
        .agg(
            F.count("*").alias("runs"),
            F.count_if(status == FAILED).alias("failed_runs"),
            F.count_if(duration_micros > max_duration_hours * 3_600_000_000).alias(
                "overlong_runs"
            ),
            F.count_if(F.isnull("finished_at")).alias("unfinished_runs"),
            F.max(F.when(status == SUCCESS, F.col("finished_at"))).alias(
                "last_success_at"
            ),
        )
    )
