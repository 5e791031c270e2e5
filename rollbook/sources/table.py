"""Versioned Parquet tables with atomic commits.

Plain Parquet cannot be overwritten while it is being read, and an interrupted write loses data.
Each write therefore goes to a new folder and is committed by a numbered manifest that lists the
live folders. Readers see either the old version or the new one, and nothing is ever deleted.
"""

import json
import uuid
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any, NamedTuple, Self
from urllib.parse import unquote, unquote_plus

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from rollbook.grain import RECORD_KEY, SCOPE_KEY, Scope
from rollbook.operators.relational import create_empty_df, deduplicate_by_max
from rollbook.runtime import run_concurrently
from rollbook.sources.location import Location

_VERSIONS_DIR = "_versions"
_DRAFT_PREFIX = "rows-"
_MAX_APPENDED_FOLDERS = 100

# IDs and surrogate keys are hex strings, which Snappy does not compress.
_COMPRESSION = "zstd"


class WriteConflict(RuntimeError):
    """A concurrent job committed first. No part of this write is visible; rerun the job."""


@dataclass(frozen=True)
class TableVersion:
    """Manifest of a table version: its schema, data folders and writer metadata (``notes``).

    If ``newest_by`` is set, reads are deduplicated to the row with the highest values in those
    columns per record. If ``awaits`` is set, the version is not live until that marker file
    (relative to the table folder) exists.
    """

    schema: dict[str, Any]
    folders: list[str]
    notes: dict[str, Any] = field(default_factory=dict)
    newest_by: Sequence[str] = ()
    awaits: str | None = None


class Table:
    """A versioned table that supports atomic overwrites and appends."""

    def __init__(self, location: Location, version_number: int | None = None) -> None:
        self.location = location
        self.number = version_number

    def pinned(self) -> Self:
        """Return the table pinned to its current version. Writes fail if another job commits first."""
        return type(self)(self.location, self._last_number())

    def exists(self) -> bool:
        return self.live_version() is not None

    def read(self) -> DataFrame:
        """Read a snapshot of the live version. Later writes do not affect the returned DataFrame."""
        return self.read_version(self.required_version())

    def notes(self) -> dict[str, Any]:
        version = self.live_version()
        return version.notes if version else {}

    def overwrite(self, rows: DataFrame, **notes: Any) -> None:
        self.publish(self.write_draft(rows, **notes))

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Append rows, compacting the table into one folder once it reaches the folder limit."""
        table = self.pinned()
        folders = table._live_folders()
        if len(folders) >= _MAX_APPENDED_FOLDERS:
            rows, folders = table.read().unionByName(rows), []
        draft = table.write_draft(rows, **notes)
        table.publish(replace(draft, folders=folders + draft.folders))

    def write_draft(
        self, rows: DataFrame, arranged: bool = False, **notes: Any
    ) -> TableVersion:
        """Stage rows as a draft version, which is invisible to readers until it is published.

        Set ``arranged`` to skip the shuffle when the rows are already evenly partitioned.
        """
        folders = self._write(
            rows if arranged else self._arrange(rows), _new_folder_name()
        )
        return TableVersion(rows.schema.jsonValue(), folders, notes)

    def read_version(self, version: TableVersion) -> DataFrame:
        spark = self.location.spark
        schema = StructType.fromJson(version.schema)
        paths = [(self.location / folder).literal for folder in version.folders]
        df = (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(spark, schema)
        )
        return (
            deduplicate_by_max(df, RECORD_KEY, version.newest_by)
            if version.newest_by
            else df
        )

    def publish(self, version: TableVersion) -> None:
        try:
            self._version_file(self._last_number() + 1).create(
                json.dumps(asdict(version)).encode()
            )
        except FileExistsError as error:
            raise WriteConflict(
                f"another job has written {self.location.uri} meanwhile"
            ) from error

    def live_version(self) -> TableVersion | None:
        for version_number in range(self._last_number(), 0, -1):
            version = TableVersion(
                **json.loads(self._version_file(version_number).read_bytes())
            )
            if not version.awaits or (self.location / version.awaits).exists():
                return version
        return None

    def required_version(self) -> TableVersion:
        version = self.live_version()
        if version is None:
            raise FileNotFoundError(
                f"no table has been published at {self.location.uri}"
            )
        return version

    def unused_folders(self) -> list[str]:
        """List folders of old versions and rejected drafts, safe to delete once no job uses them."""
        data_folders = {
            name for name in self.location.names() if name.startswith(_DRAFT_PREFIX)
        }
        live_folders = {folder.partition("/")[0] for folder in self._live_folders()}
        return [
            (self.location / name).uri for name in sorted(data_folders - live_folders)
        ]

    def _arrange(self, rows: DataFrame) -> DataFrame:
        return rows

    def _write(self, rows: DataFrame, folder: str) -> list[str]:
        rows.write.parquet((self.location / folder).uri, compression=_COMPRESSION)
        return [folder]

    def _live_folders(self) -> list[str]:
        version = self.live_version()
        return version.folders if version else []

    def _last_number(self) -> int:
        if self.number is not None:
            return self.number
        filename = (self.location / _VERSIONS_DIR).last_name("[0-9]*.json")
        return int(filename.removesuffix(".json")) if filename else 0

    def _version_file(self, version_number: int) -> Location:
        return self.location / _VERSIONS_DIR / f"{version_number:08d}.json"


class ScopedTable(Table):
    """A table partitioned by scope (tenant and year), so each scope can be overwritten separately."""

    def read_scopes(
        self, scopes: Collection[Scope], version: TableVersion | None = None
    ) -> DataFrame:
        """Read the given scopes from ``version``, which defaults to the live version."""
        version, requested_scopes = version or self.required_version(), set(scopes)
        folders = [
            folder
            for folder in version.folders
            if _parse_scope(folder) in requested_scopes
        ]
        return self.read_version(replace(version, folders=folders))

    def replace_scopes(
        self, scopes: Collection[Scope], rows: DataFrame, **notes: Any
    ) -> None:
        """Overwrite only ``scopes`` with ``rows``. A listed scope that has no rows is emptied."""
        table = self.pinned()
        table.publish(table.with_other_scopes(table.write_draft(rows, **notes), scopes))

    def with_other_scopes(
        self, draft: TableVersion, scopes: Collection[Scope]
    ) -> TableVersion:
        """Build a full version from a draft of ``scopes`` and the live folders of all other scopes."""
        current = self.live_version()
        replaced_scopes = set(scopes)
        if (
            unexpected_scopes := {_parse_scope(folder) for folder in draft.folders}
            - replaced_scopes
        ):
            raise ValueError(
                f"rows outside the scopes to replace: {sorted(unexpected_scopes)}"
            )
        if current is None:
            return draft
        retained_folders = [
            folder
            for folder in current.folders
            if _parse_scope(folder) not in replaced_scopes
        ]
        return replace(
            draft, folders=retained_folders + draft.folders, newest_by=current.newest_by
        )

    def folders_per_scope(self) -> Counter[Scope]:
        return Counter(map(_parse_scope, self._live_folders()))

    def _arrange(self, rows: DataFrame) -> DataFrame:
        """Rebalance by scope so small tenants get one file each and large ones are split by size."""
        return rows.hint("rebalance", *SCOPE_KEY)

    def _write(self, rows: DataFrame, folder: str) -> list[str]:
        # URL-encode the tenant code so that the partition value is always path-safe.
        target = self.location / folder
        scoped_df = rows.selectExpr(
            "*", "concat(api_year, '_', url_encode(tenant_code)) AS scope"
        )
        scoped_df.write.partitionBy("scope").parquet(
            target.uri, compression=_COMPRESSION
        )
        return [
            f"{folder}/{name}" for name in target.names() if name.startswith("scope=")
        ]


class TableWriteSpec(NamedTuple):
    """The target table, columns and metadata for one output of a multi-table write."""

    table: Table
    columns: Sequence[str]
    notes: dict[str, Any]


def overwrite_tables(
    specs: Sequence[TableWriteSpec],
    rows: DataFrame,
    part_number: Column,
    published: Column,
) -> list[Location]:
    """Overwrite several tables of one layer in a single Spark job.

    ``part_number`` routes each row to the table at that index in ``specs``. Rows where
    ``published`` is false are stored next to the table as side outputs. Returns the folders that
    contain the published and unpublished rows.
    """
    staging_dir = (
        specs[0].table.location.parent.make_temporary_folder("_writing") / "parts"
    )
    routed_df = rows.withColumns({"_part": part_number, "published": published})
    routed_df.write.partitionBy("_part", "published").parquet(
        staging_dir.uri, compression=_COMPRESSION
    )

    def publish_table(index: int) -> Location:
        (table, columns, notes), folder_name = specs[index], _new_folder_name()
        if (partition_dir := staging_dir / f"_part={index}").exists():
            partition_dir.move_to(table.location / folder_name)
        live_folder = f"{folder_name}/published=true"
        schema = StructType([rows.schema[column] for column in columns]).jsonValue()
        table.publish(
            TableVersion(
                schema,
                [live_folder] if (table.location / live_folder).exists() else [],
                notes,
            )
        )
        return table.location / folder_name

    output_dirs = run_concurrently(rows.sparkSession, publish_table, range(len(specs)))
    return [output_dir for output_dir in output_dirs if output_dir.exists()]


def _new_folder_name() -> str:
    return f"{_DRAFT_PREFIX}{uuid.uuid4().hex}"


def _parse_scope(folder: str) -> Scope:
    api_year, _, tenant = unquote(folder.partition("/scope=")[2]).partition("_")
    return Scope(unquote_plus(tenant), int(api_year))
