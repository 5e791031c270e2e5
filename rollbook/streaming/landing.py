"""Streaming ingestion of landed files into the raw tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rollbook.plans.load import create_raw_tables, load_listed_files
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources.folders import watch_files
from rollbook.sources.location import Location
from rollbook.sources.raw import RawStore
from rollbook.streaming.base import StreamOptions, start_foreach_batch


def stream_inbox(
    store: RawStore,
    inbox: Location,
    endpoints: DataFrame,
    options: StreamOptions,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Load each file under ``inbox`` exactly once, using the same rules as a batch load.

    Each micro-batch lists the files in the inbox, and those already in the store's registry are
    skipped. Replaying a batch after a restart therefore creates no duplicates.
    """
    create_raw_tables(store, endpoints, settings)
    return start_foreach_batch(
        watch_files(inbox),
        lambda files_df: load_listed_files(store, inbox, files_df, endpoints),
        options,
    )
