"""Shared streaming helpers: a file source and a ``foreachBatch`` sink.

None of the jobs sets a watermark. Sources resend and correct records months later, and conflicts
are resolved by pull order, so late-arriving rows must never be dropped.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rollbook.sources.location import Location

# By default, Spark ignores files more than a week older than the newest file it has seen.
_NO_AGE_LIMIT = "36500d"


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint, trigger and batch size settings for a streaming job.

    Without a trigger ``interval`` such as "5 minutes", the job processes available data and stops.
    """

    checkpoint: Location
    interval: str | None = None
    files_per_batch: int = 10_000


def watch(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str,
    options: StreamOptions,
) -> DataFrame:
    """Read the files under a path or glob, recursively, as a streaming DataFrame."""
    return spark.readStream.load(
        path,
        file_format,
        schema,
        recursiveFileLookup=True,
        maxFileAge=_NO_AGE_LIMIT,
        maxFilesPerTrigger=options.files_per_batch,
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    options: StreamOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start the query. A restart may replay the last batch, so ``process_batch`` must be idempotent."""
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .outputMode(output_mode)
        .option("checkpointLocation", options.checkpoint.uri)
        .trigger(**trigger)
        .start()
    )
