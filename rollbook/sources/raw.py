"""Raw data sources: grouped Parquet exports and the append-only raw store."""

import io
import uuid
from collections.abc import Collection, Iterable, Sequence
from contextlib import nullcontext
from typing import Any, Protocol
from urllib.parse import unquote

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.functions.naming import (
    DELETES_TABLE,
    DESCRIPTORS_TABLE,
    REJECTS_TABLE,
    to_table_name,
)
from rollbook.grain import RESOURCE, SCOPE_KEY
from rollbook.operators.relational import create_empty_df, union_all
from rollbook.runtime import run_concurrently, session_setting
from rollbook.sources.location import Location
from rollbook.sources.resources import EXPORTS, RESOURCES, Resource
from rollbook.sources.schemas import ENVELOPE_SCHEMA, STORED_ENVELOPE_SCHEMA
from rollbook.sources.table import Table

_TABLE_PREFIX = "target_table="
_SHARED_TABLES = {DELETES_TABLE, DESCRIPTORS_TABLE, REJECTS_TABLE}
_STORED_ROW_SCHEMA = (
    StructType([*STORED_ENVELOPE_SCHEMA])
    .add("target_table", "string")
    .add("load_id", "integer")
)
_OUTPUT_COLUMNS = [*ENVELOPE_SCHEMA.names, "change_version"]

# JSON compresses so well that a default-sized row group would give one task millions of documents.
_ROW_GROUP_BYTES = 8 * 1024 * 1024

# Each open writer buffers a row group. Above this limit, a task sorts its remaining rows instead.
_MAX_OPEN_FILES = 32


class RawSource(Protocol):
    """A source of rows in the raw envelope schema, with ``change_version`` where available."""

    def rows(self, resources: Sequence[Resource] | None = None) -> DataFrame:
        """Return rows for the given resources, or for all resources including unknown ones."""

    def group(self, name: str) -> DataFrame:
        """Return rows for one resource group, such as ``raw_attendance``."""

    def tombstones(self, resources: Sequence[Resource] | None = None) -> DataFrame:
        """Return tombstones for the given resources, or for all resources by default."""

    def descriptors(self) -> DataFrame:
        """Return the rows of all descriptor lists."""

    def version(self) -> str | None:
        """Return a version token that changes whenever the data does, or None if unsupported."""


def _matches_resources(resources: Iterable[Resource] | None) -> Column:
    if resources is None:
        return F.lit(True)
    return F.col("name").isin([resource.name for resource in resources])


class GroupedExport:
    """A directory of ``raw_<group>.parquet`` tables, each containing several resources."""

    def __init__(self, directory: Location) -> None:
        self.folder = directory
        self._tables: dict[str, DataFrame] = {}
        self._opening = uuid.uuid4().hex

    def group(self, name: str) -> DataFrame:
        if name not in self._tables:
            path = (self.folder / f"{name}.parquet").literal
            self._tables[name] = self.folder.spark.read.schema(ENVELOPE_SCHEMA).parquet(
                path
            )
        return self._tables[name]

    def rows(self, resources: Sequence[Resource] | None = None) -> DataFrame:
        if resources is None:
            return union_all(map(self.group, EXPORTS))
        exports = sorted({resource.export for resource in resources if resource.export})
        if not exports:
            return create_empty_df(self.folder.spark, ENVELOPE_SCHEMA)
        return union_all(
            self.group(export).where(
                _matches_resources(r for r in resources if r.export == export)
            )
            for export in exports
        )

    def tombstones(self, resources: Sequence[Resource] | None = None) -> DataFrame:
        return self.group("raw_deletes").where(_matches_resources(resources))

    def descriptors(self) -> DataFrame:
        return self.group("raw_descriptors")

    def version(self) -> str:
        """Return a per-instance token. File listings are cached, so new data needs a new instance."""
        return self._opening


class RawStore:
    """Append-only raw tables: one per resource, plus shared delete, descriptor and reject tables.

    A load allocates the next load ID, writes all its tables in one job under
    ``target_table=<table>/load_id=<number>``, and then commits its files to the registry. Readers
    see only committed loads, so an interrupted load is invisible and safe to retry. The same
    applies to the later of two concurrent loads, which raises ``WriteConflict``.
    """

    def __init__(self, location: Location, registry: Table | None = None) -> None:
        self.location = location
        self._registry = registry or Table(location / "_loads")

    def pinned(self) -> "RawStore":
        """Return a snapshot of the store. Appending to it fails if another load commits first."""
        return RawStore(self.location, self._registry.pinned())

    def last_load(self) -> int:
        """Return the ID of the latest committed load, or 0 if there is none."""
        return self._loads()["last_load"]

    def files_loaded_after(self, load_id: int) -> DataFrame:
        """Return registry entries for loads after ``load_id``, one per file, feed and table."""
        if not self._registry.exists():
            return _build_registry_entries(self._read([]))
        return self._registry.read().where(F.col("load_id") > load_id)

    def table_names(self) -> list[str]:
        return list(self._table_folders())

    def create_tables(self, names: Collection[str]) -> None:
        """Create each missing table with an empty Parquet file so readers can infer its schema."""
        empty_parquet = io.BytesIO()
        pq.ParquetWriter(empty_parquet, to_arrow_schema(STORED_ENVELOPE_SCHEMA)).close()

        def create_table(name: str) -> None:
            partition_dir = self.location / f"{_TABLE_PREFIX}{name}" / "load_id=0"
            (partition_dir / "empty.parquet").create(empty_parquet.getvalue())

        missing_tables = {*names, *_SHARED_TABLES} - set(self.table_names())
        run_concurrently(self.location.spark, create_table, missing_tables)

    def append(self, rows: DataFrame, arranged: bool = False) -> int | None:
        """Append rows to their ``target_table`` and return the load ID, or None for an empty load.

        Set ``arranged`` to skip the shuffle and sort when the input is already clustered into large
        partitions of a few tables each, as it is for an export.
        """
        spark = self.location.spark
        snapshot = self.pinned()
        # Never reuse the ID of an earlier attempt, which may have left orphaned files.
        load_id = (self.location / "_attempts").claim_number()
        rows = rows.withColumn("load_id", F.lit(load_id))
        rows = union_all([create_empty_df(spark, _STORED_ROW_SCHEMA), rows]).select(
            *_STORED_ROW_SCHEMA.names
        )
        if not arranged:
            rows = rows.hint("rebalance", "target_table").sortWithinPartitions(
                "target_table",
                "load_id",
                "name",
                *SCOPE_KEY,
                "filename",
                "file_row_number",
            )
        concurrent_writers = session_setting(
            spark, "spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_FILES
        )
        with concurrent_writers if arranged else nullcontext():
            (
                rows.write.partitionBy("target_table", "load_id")
                .option("parquet.block.size", _ROW_GROUP_BYTES)
                .parquet(self.location.uri, mode="append", compression="zstd")
            )
        partition_dirs = self._folders_of(load_id)
        if not partition_dirs:
            return None
        load_state = snapshot._loads()
        snapshot._registry.append(
            _build_registry_entries(self._read(partition_dirs)),
            last_load=load_id,
            abandoned=[
                *load_state["abandoned"],
                *range(load_state["last_load"] + 1, load_id),
            ],
        )
        return load_id

    def unseen(self, files_df: DataFrame) -> DataFrame:
        """Filter out files already ingested, or already rejected for the same ``reason``."""
        if not self._registry.exists():
            return files_df
        seen_df = self._registry.read().selectExpr(
            "filename AS seen_filename", "refusal"
        )
        join_condition = (
            "filename = seen_filename AND (refusal IS NULL OR refusal = reason)"
        )
        return files_df.join(seen_df, F.expr(join_condition), "left_anti")

    def read(self, tables: Collection[str]) -> DataFrame:
        """Read the committed rows of the given tables, with ``target_table`` and ``load_id``."""
        load_state = self._loads()
        load_id = F.col("load_id")
        is_committed = (load_id <= load_state["last_load"]) & ~load_id.isin(
            load_state["abandoned"]
        )
        table_dirs = [
            path for name, path in self._table_folders().items() if name in tables
        ]
        return self._read(table_dirs).where(is_committed)

    def loaded(self) -> DataFrame:
        """Return all accepted rows: documents, tombstones and descriptors."""
        return self.read(set(self.table_names()) - {REJECTS_TABLE})

    def read_load(self, load_id: int | None) -> DataFrame:
        """Read the rows written by one load across all tables. An empty load yields no rows."""
        return self._read(self._folders_of(load_id) if load_id else [])

    def rejects(self) -> DataFrame:
        """Return the quarantined files and lines with their rejection reasons."""
        return self.read([REJECTS_TABLE]).selectExpr(
            "filename", "file_row_number", "reason", "v AS line"
        )

    def rows(self, resources: Sequence[Resource] | None = None) -> DataFrame:
        if resources is None:
            tables = set(self.table_names()) - _SHARED_TABLES
        else:
            tables = {to_table_name(resource.name) for resource in resources}
        return (
            self.read(tables)
            .where(_matches_resources(resources))
            .select(*_OUTPUT_COLUMNS)
        )

    def group(self, name: str) -> DataFrame:
        return self.rows(
            [resource for resource in RESOURCES.values() if resource.export == name]
        )

    def tombstones(self, resources: Sequence[Resource] | None = None) -> DataFrame:
        return (
            self.read([DELETES_TABLE])
            .where(_matches_resources(resources))
            .select(*_OUTPUT_COLUMNS)
        )

    def descriptors(self) -> DataFrame:
        return self.read([DESCRIPTORS_TABLE]).select(*ENVELOPE_SCHEMA.names)

    def version(self) -> str:
        return f"{self.location.absolute_path} after load {self.last_load()}"

    def _loads(self) -> dict[str, Any]:
        return {"last_load": 0, "abandoned": []} | self._registry.notes()

    def _table_folders(self) -> dict[str, Location]:
        return {
            unquote(name.removeprefix(_TABLE_PREFIX)): self.location / name
            for name in self.location.names()
            if name.startswith(_TABLE_PREFIX)
        }

    def _folders_of(self, load_id: int) -> list[Location]:
        paths = (
            table_dir / f"load_id={load_id}"
            for table_dir in self._table_folders().values()
        )
        return [path for path in paths if path.exists()]

    def _read(self, paths: Sequence[Location]) -> DataFrame:
        spark = self.location.spark
        if not paths:
            return create_empty_df(spark, _STORED_ROW_SCHEMA)
        reader = spark.read.schema(_STORED_ROW_SCHEMA).option(
            "basePath", self.location.uri
        )
        return reader.parquet(*(path.literal for path in paths))


def _build_registry_entries(written_df: DataFrame) -> DataFrame:
    group_keys = ["load_id", "filename", *RESOURCE, "target_table"]
    file_reject_reason = F.when(F.col("file_row_number") == 0, F.col("reason")).alias(
        "refusal"
    )
    # max() on a string forces a sort-based aggregate, so pre-aggregate the lines without it first.
    counts_df = written_df.groupBy(*group_keys, file_reject_reason).agg(
        F.count("*").alias("row_count"),
        F.max("pull_timestamp").alias("pull_timestamp"),
        F.max("change_version").alias("max_version"),
    )
    max_aggs = (
        F.max(name).alias(name) for name in ("pull_timestamp", "max_version", "refusal")
    )
    return counts_df.groupBy(*group_keys).agg(
        F.sum("row_count").alias("row_count"), *max_aggs
    )
