"""Ingestion jobs for API pulls, landed files, code lists and rule files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators import code_lists, records, run_log
from rollbook.plans import extract, load
from rollbook.sources import api, landing
from rollbook.sources.dataset import Dataset, Warehouse


def extract_load_resources(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    options: extract.ExtractOptions = extract.ExtractOptions(),
) -> DataFrame:
    """Incrementally extract changes from the source replica and report load results per feed."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.at(spark, root)
    transport = api.ChangeLogTransport(dataset.api_changes)
    return extract.extract(
        warehouse, transport, dataset.endpoints, options, dataset.load_log
    )


def read_api_pages(
    spark: SparkSession,
    data_dir: str,
    after_version: int | None = None,
    up_to_version: int | None = None,
    max_requests: int = api.DEFAULT_MAX_REQUESTS,
) -> DataFrame:
    """Fetch a snapshot of live documents from each enabled endpoint and summarize its pages."""
    dataset = Dataset(spark, data_dir)
    transport = api.ChangeLogTransport(dataset.api_changes, live_only=True)
    feeds = api.list_feeds(transport.scopes(), dataset.endpoints).where("NOT is_delete")
    feed_counts = api.fetch_feed_counts(
        transport, feeds, after_version, up_to_version, max_requests
    )
    return api.summarize_pages(
        api.fetch_documents(transport, feed_counts, max_requests)
    ).drop("is_delete")


def landed_rejects(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine the archived files and lines that cannot be loaded, so they can be resent."""
    dataset = Dataset(spark, data_dir)
    files = landing.route_files(dataset.landed_files, dataset.endpoints)
    rejected_df = landing.validate_json_lines(landing.explode_lines(files)).where(
        "reason IS NOT NULL"
    )
    quarantine_table = Warehouse.at(spark, root).table("audit", "landed_rejects")
    quarantine_table.overwrite(
        rejected_df.selectExpr("filename", "file_row_number", "reason", "v AS line")
    )
    return quarantine_table.read()


def load_deletes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load archived delete files into the shared tombstone table and summarize it per record."""
    dataset = Dataset(spark, data_dir)
    raw_store = Warehouse.at(spark, root).raw
    delete_files = dataset.landed_files.where(
        F.col("filename").rlike(r"_deletes/[^/]*\z")
    )
    load.load_files(raw_store, delete_files, dataset.endpoints)
    return records.summarize_tombstones(raw_store.tombstones())


def load_descriptors(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load all tenants' code lists into one table, using the latest full pull of each list."""
    table = Warehouse.at(spark, root).code_lists
    load.load_code_lists(table, Dataset(spark, data_dir).raw.descriptors())
    return code_lists.filter_valid_codes(table.read())


def load_rule_tables(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the rule files into typed tables and report the load status of each line."""
    warehouse = Warehouse.at(spark, root)
    load.load_rules(warehouse, Dataset(spark, data_dir).rules)
    return load.get_rule_report_table(warehouse).read()


def change_version_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change version range of each successful pull, flagging the latest per feed."""
    return run_log.build_change_version_ledger(Dataset(spark, data_dir).load_log)


def pull_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pending source changes per feed, to detect pulls that stalled or never ran."""
    dataset = Dataset(spark, data_dir)
    return run_log.compute_pull_backlog(
        dataset.api_changes, dataset.load_log, dataset.endpoints
    )
