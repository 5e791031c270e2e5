"""Streaming daily counts of failed and long-running pulls from the run log."""

from pyspark.sql.streaming import StreamingQuery

from rollbook.operators.run_log import compute_daily_health
from rollbook.sources.location import Location
from rollbook.sources.schemas import LOAD_LOG_SCHEMA
from rollbook.sources.table import Table
from rollbook.streaming.base import StreamOptions, start_foreach_batch, watch

OVERLONG_HOURS = 6


def stream_daily_health(
    table: Table,
    log_folder: Location,
    options: StreamOptions,
    overlong_hours: int = OVERLONG_HOURS,
) -> StreamingQuery:
    """Overwrite ``table`` with the counts per tenant and day after each micro-batch of log files.

    Spark's state store holds one row per tenant and day, regardless of log size. State is restored
    from the checkpoint, so a restart does not double-count runs.
    """
    log_df = watch(
        log_folder.spark, log_folder.literal, "parquet", LOAD_LOG_SCHEMA, options
    )
    counts_df = compute_daily_health(log_df, overlong_hours)
    return start_foreach_batch(
        counts_df, table.overwrite, options, output_mode="complete"
    )
