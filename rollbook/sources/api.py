"""Paginated extraction from the tenants' source APIs.

A *feed* is either the documents or the deletes of one endpoint in one scope. Feeds and pages are
DataFrame rows, so requests run on the executors and a single large feed is read in parallel.
"""

from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.naming import is_descriptor_list
from rollbook.functions.payload import project_records
from rollbook.grain import FEED_KEY, RECORD_KEY, SCOPE_KEY
from rollbook.operators.relational import (
    deduplicate_by_max,
    join_lookup,
    add_row_numbers,
    union_all,
)
from rollbook.runtime import materialize

DEFAULT_PAGE_SIZE = 500
DEFAULT_MAX_REQUESTS = 4

# A request covers the change versions in (after_version, up_to_version]; null means unbounded.
FEED_REQUEST_COLUMNS = [
    *FEED_KEY,
    "namespace",
    "page_size",
    "after_version",
    "up_to_version",
]
PAGE_KEY = [*FEED_KEY, "page_size", "page_offset"]

_PAGES_PER_RUN = 10_000


class Transport(Protocol):
    """Interface for accessing the sources. Requests within a partition run sequentially."""

    def scopes(self) -> DataFrame:
        """Return each source's ``tenant_code`` and ``api_year``, and its versions if known."""

    def measure(self, feeds: DataFrame) -> DataFrame:
        """Add ``total_rows`` to each feed request and resolve a null ``up_to_version``.

        ``feeds`` has the ``FEED_REQUEST_COLUMNS``. A transport that can fail sets ``error`` on the
        feeds that it could not reach.
        """

    def fetch(self, pages: DataFrame) -> DataFrame:
        """Return the ``PAGE_KEY`` columns, ``change_version`` and ``v`` of each page's documents.

        A page is a row from ``measure`` with a ``page_offset``. A transport that can fail returns
        one row with an ``error`` for each page that it could not fetch.
        """


def list_feeds(scopes: DataFrame, endpoints: DataFrame) -> DataFrame:
    """List each scope's feeds: one per enabled endpoint, plus a delete feed where applicable."""
    has_deletes = F.col("fetch_deletes") & ~is_descriptor_list()
    catalog = (
        endpoints.where("enabled")
        .withColumn("is_delete", F.explode(F.array(F.lit(False), F.lit(True))))
        .where(~F.col("is_delete") | has_deletes)
        .withColumn(
            "page_size", F.expr(f"IF(page_size > 0, page_size, {DEFAULT_PAGE_SIZE})")
        )
        .agg(F.collect_list(F.struct("name", "is_delete", "namespace", "page_size")))
    )
    return scopes.select(*SCOPE_KEY, catalog.scalar().alias("feeds")).select(
        *SCOPE_KEY, F.inline("feeds")
    )


def fetch_feed_counts(
    transport: Transport,
    feeds: DataFrame,
    after_version: Column | int | None = None,
    up_to_version: Column | int | None = None,
    max_requests: int = DEFAULT_MAX_REQUESTS,
) -> DataFrame:
    """Fetch each feed's document count for a range of change versions.

    The counts are materialized so that a retried ``fetch_documents`` task requests the same pages.
    """
    requests = feeds.withColumns(
        {
            "after_version": F.lit(after_version).cast("bigint"),
            "up_to_version": F.lit(up_to_version).cast("bigint"),
        }
    ).select(*FEED_REQUEST_COLUMNS)
    return materialize(
        transport.measure(_repartition_by_source(requests, max_requests))
    )


def fetch_documents(
    transport: Transport,
    feed_counts: DataFrame,
    max_requests: int = DEFAULT_MAX_REQUESTS,
) -> DataFrame:
    """Fetch every page of each feed, with at most ``max_requests`` concurrent requests per source.

    A row with an ``error`` means that its feed could not be counted or was not fully fetched.
    """
    # Generate page offsets in two steps to keep arrays small even for very large feeds.
    rows_per_run = f"{_PAGES_PER_RUN}L * page_size"
    pages = (
        feed_counts.where("total_rows > 0")
        .selectExpr(
            "*", f"explode(sequence(0L, total_rows - 1, {rows_per_run})) AS run"
        )
        .selectExpr(
            *FEED_REQUEST_COLUMNS,
            "total_rows",
            f"explode(sequence(run, least(run + {rows_per_run}, total_rows) - 1, page_size)) "
            "AS page_offset",
        )
    )
    failed_feeds = (
        _ensure_error_column(feed_counts)
        .where("error IS NOT NULL")
        .select(*FEED_KEY, "error")
    )
    return union_all(
        [
            _ensure_error_column(
                transport.fetch(_repartition_by_source(pages, max_requests))
            ),
            failed_feeds,
        ]
    )


def _ensure_error_column(df: DataFrame) -> DataFrame:
    return df if "error" in df.columns else df.selectExpr("*", "STRING(NULL) AS error")


def _repartition_by_source(requests: DataFrame, max_requests: int) -> DataFrame:
    """Distribute each source's requests across at most ``max_requests`` partitions."""
    bucket = F.pmod(F.xxhash64(*requests.columns), F.lit(max_requests))
    # Request rows are tiny but slow to run. An explicit count stops AQE from coalescing partitions.
    num_partitions = requests.sparkSession.sparkContext.defaultParallelism
    return requests.repartition(num_partitions, *SCOPE_KEY, bucket)


def summarize_pages(documents: DataFrame) -> DataFrame:
    """Return the row count and change version range of each page from ``fetch_documents``."""
    page_number = F.expr("page_offset DIV page_size + 1 AS page_number")
    return documents.groupBy(*FEED_KEY, page_number, "page_offset").agg(
        F.count("*").alias("row_count"),
        F.min("change_version").alias("first_version"),
        F.max("change_version").alias("last_version"),
    )


def resolve_live_documents(changes: DataFrame) -> DataFrame:
    """Return the latest change for each record in a change log, excluding deleted records."""
    latest_changes = deduplicate_by_max(
        project_records(changes), RECORD_KEY, ["change_version"]
    )
    return latest_changes.where("NOT is_delete")


class ChangeLogTransport:
    """A transport backed by a change log table, for sources that provide a replica or export.

    With ``live_only`` it serves only the current state, like an API that keeps no history.
    """

    def __init__(self, changes: DataFrame, live_only: bool = False) -> None:
        self._scopes = changes.select(*SCOPE_KEY).distinct()
        source_df = (
            materialize(resolve_live_documents(changes)) if live_only else changes
        )
        self.changes = source_df.select(*FEED_KEY, "change_version", "v")

    def scopes(self) -> DataFrame:
        return self._scopes

    def measure(self, feeds: DataFrame) -> DataFrame:
        return (
            self._in_range(feeds)
            .groupBy(*FEED_KEY, "namespace", "page_size", "after_version")
            .agg(
                F.max("change_version").alias("up_to_version"),
                F.count("*").alias("total_rows"),
            )
        )

    def fetch(self, pages: DataFrame) -> DataFrame:
        in_range_df = self._in_range(pages.select(*FEED_REQUEST_COLUMNS).distinct())
        numbered_df = add_row_numbers(in_range_df, FEED_KEY, ["change_version"])
        paged_df = numbered_df.selectExpr(
            "*", "(position - 1) DIV page_size * page_size AS page_offset"
        )
        return paged_df.select(*PAGE_KEY, "change_version", "v").join(
            pages, PAGE_KEY, "left_semi"
        )

    def _in_range(self, feeds: DataFrame) -> DataFrame:
        return join_lookup(self.changes, feeds, FEED_KEY, "inner").where(
            "(after_version IS NULL OR change_version > after_version)"
            " AND (up_to_version IS NULL OR change_version <= up_to_version)"
        )
