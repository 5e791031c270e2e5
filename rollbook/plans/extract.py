"""Incrementally extract changes from the source APIs into the raw tables.

A run writes the extracted data to landing files, loads them atomically, and only then updates the
ledger (watermarks and load log). If it fails before the load commits, none of its data is visible
and the next run extracts the same changes again. If it fails after the commit, the next run first
brings the ledger up to date with that load.
"""

import uuid
from collections.abc import Collection
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.functions.naming import DELETES_TABLE, is_descriptor_list, target_table
from rollbook.grain import FEED_KEY, RESOURCE, SCOPE_KEY, Scope, in_scopes
from rollbook.operators import run_log
from rollbook.operators.relational import create_empty_df, join_lookup, union_all
from rollbook.plans.load import create_raw_tables
from rollbook.runtime import materialize
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources import api, folders, landing
from rollbook.sources.dataset import Warehouse
from rollbook.sources.location import Location
from rollbook.sources.schemas import LOAD_LOG_SCHEMA
from rollbook.sources.table import Table

_LINES_PER_FILE = 20_000

# Each landed line stores the document as a string, so even malformed payloads are kept verbatim.
_LANDED_LINE_SCHEMA = (
    "tenant_code string, api_year int, name string, is_delete boolean, "
    "change_version bigint, v string, error string"
)


@dataclass(frozen=True)
class ExtractOptions:
    """Extraction options.

    ``scopes`` limits the run to the given tenant-years. Code lists are always extracted in full.
    """

    scopes: Collection[Scope] | None = None
    use_change_versions: bool = True
    include_code_lists: bool = False
    max_requests: int = api.DEFAULT_MAX_REQUESTS


class SourceError(RuntimeError):
    """Raised when some feeds fail to extract. The rest are loaded; see the run log for details."""


def extract(
    warehouse: Warehouse,
    transport: api.Transport,
    endpoints: DataFrame,
    options: ExtractOptions = ExtractOptions(),
    legacy_log_df: DataFrame | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Extract, land and load changes above each feed's watermark, and return a per-feed summary.

    ``legacy_log_df`` holds runs that predate this warehouse's log; their watermarks also apply.
    A feed that fails on any page loads nothing and keeps its watermark. It does not block other
    feeds: it is logged as failed, and ``SourceError`` is raised after the rest are loaded.
    """
    create_raw_tables(warehouse.raw, endpoints, settings)
    store = warehouse.raw.pinned()
    advance_ledger(warehouse)
    pulled_at = datetime.now(UTC)
    landing_root = warehouse.layer("pulls")
    source_scopes_df = transport.scopes()
    watermarks_df = _marks(warehouse, legacy_log_df).where(
        F.lit(options.use_change_versions)
    )
    feeds_df = _select_feeds(source_scopes_df, endpoints, options).join(
        watermarks_df, FEED_KEY, "left"
    )
    feed_counts_df = api.fetch_feed_counts(
        transport,
        feeds_df,
        F.col("previous_version"),
        max_requests=options.max_requests,
    )
    folder = _write_landing_files(
        api.fetch_documents(transport, feed_counts_df, options.max_requests),
        landing_root,
        pulled_at,
    )
    failures_df = _read_failures(folder)
    records_df = join_lookup(
        _read_landing_files(folder, pulled_at), failures_df, FEED_KEY, "left_anti"
    )
    if source_scopes_df.columns != SCOPE_KEY:
        records_df = join_lookup(records_df, source_scopes_df, SCOPE_KEY)
    load_id = store.append(records_df)
    advance_ledger(warehouse)
    _raise_on_failures(warehouse, failures_df, pulled_at)
    return _summarize_load(warehouse.raw.read_load(load_id), watermarks_df)


def advance_ledger(warehouse: Warehouse) -> None:
    """Advance each feed's watermark to match the committed loads, and log those pulls as successful.

    Watermarks have their own table because an inactive feed's last pull may be purged from the
    log. They are written first, and the write is idempotent.
    """
    load_log = warehouse.load_log
    last_logged_id = load_log.notes().get("last_load", 0)
    last_load_id = warehouse.raw.last_load()
    if last_logged_id == last_load_id:
        return
    pulls_df = (
        warehouse.raw.files_loaded_after(last_logged_id)
        .where("max_version IS NOT NULL")
        .withColumn("is_delete", F.col("target_table") == DELETES_TABLE)
        .groupBy("load_id", *FEED_KEY)
        .agg(
            F.max("pull_timestamp").alias("started_at"),
            F.max("max_version").alias("max_version"),
        )
        .withColumn("status", F.lit(run_log.SUCCESS))
    )
    _get_watermark_table(warehouse).overwrite(_marks(warehouse, pulls_df))
    load_log.append(_build_load_log_rows(pulls_df), last_load=last_load_id)


def _raise_on_failures(
    warehouse: Warehouse, failed_feeds_df: DataFrame, pulled_at: datetime
) -> None:
    failures_df = failed_feeds_df.withColumns(
        {
            "started_at": F.lit(pulled_at),
            "status": F.lit(run_log.FAILED),
            "message": F.col("error"),
        }
    )
    if first_failure := failures_df.first():
        warehouse.load_log.append(
            _build_load_log_rows(failures_df), **warehouse.load_log.notes()
        )
        raise SourceError(
            f"{failures_df.count()} feeds could not be pulled, as in {first_failure.error}"
        )


def _build_load_log_rows(pulls_df: DataFrame) -> DataFrame:
    run_id = F.shiftrightunsigned(F.xxhash64("started_at", *FEED_KEY), 1)
    finished_df = pulls_df.withColumns(
        {"run_id": run_id, "finished_at": F.current_timestamp()}
    )
    return union_all(
        [create_empty_df(pulls_df.sparkSession, LOAD_LOG_SCHEMA), finished_df]
    ).select(*LOAD_LOG_SCHEMA.names)


def _get_watermark_table(warehouse: Warehouse) -> Table:
    return warehouse.table("audit", "version_marks")


def _marks(warehouse: Warehouse, log_df: DataFrame | None) -> DataFrame:
    """Return the higher of the stored and logged watermark per feed. Code lists have none."""
    log_df = (
        create_empty_df(warehouse.spark, LOAD_LOG_SCHEMA) if log_df is None else log_df
    )
    watermarks_df = run_log.version_marks(log_df.where(~is_descriptor_list()))
    if not _get_watermark_table(warehouse).exists():
        return watermarks_df
    combined_df = watermarks_df.unionByName(_get_watermark_table(warehouse).read())
    return combined_df.groupBy(*FEED_KEY).agg(
        F.max("previous_version").alias("previous_version")
    )


def _select_feeds(
    scopes: DataFrame, endpoints: DataFrame, options: ExtractOptions
) -> DataFrame:
    if options.scopes is not None:
        scopes = scopes.where(in_scopes(options.scopes))
    if not options.include_code_lists:
        endpoints = endpoints.where(~is_descriptor_list())
    return api.list_feeds(scopes, endpoints)


def _write_landing_files(
    fetched_df: DataFrame, landing_root: Location, pulled_at: datetime
) -> Location:
    """Write documents and errors to separate partitions.

    Lines are sorted by change version because line order is later used as a tiebreaker.
    """
    folder = landing_root / f"{pulled_at:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
    partition_columns = {
        "kind": F.expr("IF(error IS NULL, 'documents', 'errors')"),
        "tenant": F.url_encode("tenant_code"),
        "year": F.col("api_year"),
    }
    (
        fetched_df.select(*FEED_KEY, "change_version", "v", "error")
        .withColumns(partition_columns)
        .hint("rebalance", *SCOPE_KEY)
        .sortWithinPartitions(*partition_columns, "change_version")
        .write.partitionBy(*partition_columns)
        .option("maxRecordsPerFile", _LINES_PER_FILE)
        .json(folder.uri, compression="none")
    )
    return folder


def _read_failures(folder: Location) -> DataFrame:
    errors_folder = folder / "kind=errors"
    schema = StructType.fromDDL(_LANDED_LINE_SCHEMA)
    if not errors_folder.exists():
        return create_empty_df(folder.spark, schema).select(*FEED_KEY, "error")
    errors_df = folder.spark.read.json(errors_folder.literal, schema)
    return errors_df.groupBy(*FEED_KEY).agg(F.min("error").alias("error"))


def _read_landing_files(folder: Location, pulled_at: datetime) -> DataFrame:
    files_df = folders.list_files(folder).where("filename LIKE 'kind=documents/%.json'")
    files_df = files_df.withColumn(
        "filename", F.concat(F.lit(f"{folder.name}/"), "filename")
    )
    splits_df = folders.read_file_splits(materialize(files_df), folder.parent)
    lines_df = landing.explode_lines(
        splits_df.withColumn("reason", F.lit(None).cast("string"))
    )
    parsed_line = F.from_json("v", _LANDED_LINE_SCHEMA, {"mode": "FAILFAST"})
    return lines_df.select(
        "filename", "file_row_number", F.inline(F.array(parsed_line))
    ).withColumns(
        {
            "pull_timestamp": F.lit(pulled_at),
            "pull_date": F.lit(pulled_at.date()),
            "target_table": target_table(),
        }
    )


def _summarize_load(loaded_df: DataFrame, marks: DataFrame) -> DataFrame:
    feed_stats_df = loaded_df.groupBy(
        *RESOURCE,
        (F.col("target_table") == DELETES_TABLE).alias("is_delete"),
        "target_table",
    ).agg(
        F.count("*").alias("rows_loaded"),
        F.min("change_version").alias("min_version"),
        F.max("change_version").alias("max_version"),
    )
    return feed_stats_df.join(marks, FEED_KEY, "left").select(
        *FEED_KEY,
        "target_table",
        "previous_version",
        "rows_loaded",
        "min_version",
        "max_version",
    )
