"""Distributed listing and selective reading of text files.

Spark's file sources do not suit an inbox. They skip empty files and names that begin with ``_`` or
``.``, they track every landed filename in a single process, and they cannot read only the files
selected by a join. This module treats filenames as rows and reads with Arrow file systems instead.
"""

import io
import re
import time
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from rollbook.operators.relational import create_literal_df
from rollbook.runtime import pickle_module_by_value, get_shuffle_partitions
from rollbook.sources.location import Location

pickle_module_by_value(__name__)

SPLIT_BYTES = 8 * 1024 * 1024

_LISTING_SCHEMA = "filename string, size bigint"
# Each folder at this depth (a tenant-year in an inbox) is listed recursively by a single task.
_LISTING_SPLIT_DEPTH = 3
_NAMES_PER_BATCH = 10_000


def list_files(folder: Location) -> DataFrame:
    """Recursively list the relative ``filename`` and the ``size`` of every file in ``folder``."""
    uri = _to_arrow_uri(folder)
    subfolders = create_literal_df(
        folder.spark, ({"path": p} for p in _list_subfolders(uri)), "path string"
    )

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            listing
            for batch in batches
            for listing in _list(uri, batch["path"].to_pylist())
        )

    num_partitions = folder.spark.sparkContext.defaultParallelism
    return subfolders.repartition(num_partitions).mapInArrow(
        list_partition, _LISTING_SCHEMA
    )


def watch_files(folder: Location) -> DataFrame:
    """Stream a full ``list_files`` snapshot per micro-batch, without tracking seen files."""
    spark = folder.spark
    spark.dataSource.register(_FolderDataSource)
    options = {
        "uri": _to_arrow_uri(folder),
        "tasks": spark.sparkContext.defaultParallelism,
    }
    return spark.readStream.load(format=_FolderDataSource.name(), **options)


def read_file_splits(
    files: DataFrame, folder: Location, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the listed ``files`` as line-aligned splits, each with ``lines_before`` and ``body``.

    A split contains the lines that start within its ``split_bytes`` range. A first pass counts the
    lines in all but the last split of each file, so large files are numbered in parallel without
    shuffling text. A row whose ``size`` is 0 yields one empty split, and its file is not opened.
    """
    uri = _to_arrow_uri(folder)
    num_partitions = get_shuffle_partitions(folder.spark)
    read_bodies = partial(_read, uri, split_bytes)

    @F.arrow_udf("bigint")
    def count_lines(filenames: pa.Array, starts: pa.Array) -> pa.Array:
        return pa.array(
            (body.count(b"\n") for body in read_bodies(filenames, starts)), pa.int64()
        )

    def add_bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, body in enumerate(
                read_bodies(batch["filename"], batch["start"])
            ):
                yield batch.slice(index, 1).append_column("body", pa.array([body]))

    start_expr = f"explode_outer(IF(size > 0, sequence(0, size - 1, {split_bytes:d}), NULL)) AS start"
    splits = files.selectExpr("*", start_expr)
    split_end = F.col("start") + split_bytes
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("filename").orderBy("start")
    )
    line_offsets = (
        splits.where(split_end < F.col("size"))
        .repartition(num_partitions)
        .withColumn("lines", count_lines("filename", "start"))
        .select(
            "filename", split_end.alias("start"), cumulative_lines.alias("lines_before")
        )
    )
    numbered_splits = splits.join(
        line_offsets, ["filename", "start"], "left"
    ).repartition(num_partitions)
    numbered_splits = numbered_splits.fillna({"lines_before": 0})
    loaded_splits = numbered_splits.mapInArrow(
        add_bodies, StructType([*numbered_splits.schema]).add("body", "binary")
    )
    return loaded_splits.withColumn("body", F.col("body").cast("string")).drop("start")


class _FolderDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "rollbook_folder"

    def schema(self) -> str:
        return _LISTING_SCHEMA

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _FolderStreamReader(self.options["uri"], int(self.options["tasks"]))


class _FolderStreamReader(DataSourceStreamReader):
    def __init__(self, uri: str, tasks: int) -> None:
        self.uri = uri
        self.tasks = tasks

    def initialOffset(self) -> dict:
        return {"looked_at": 0}

    def latestOffset(self) -> dict:
        return {"looked_at": time.time_ns()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        paths = _list_subfolders(self.uri)
        return [
            InputPartition(paths[n :: self.tasks])
            for n in range(min(self.tasks, len(paths)))
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return _list(self.uri, partition.value)


def _to_arrow_uri(folder: Location) -> str:
    base_uri = re.sub(r"^s3[an]:", "s3:", folder.file_system_uri).removesuffix("/")
    return base_uri + quote(folder.absolute_path)


def _open_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    file_system, root = fs.FileSystem.from_uri(uri)
    return file_system, f"{root.rstrip('/')}/"


def _list_subfolders(uri: str) -> list[str]:
    """List relative folder paths down to ``_LISTING_SPLIT_DEPTH``; all but the root end in "/"."""
    file_system, root = _open_filesystem(uri)
    levels = [[""]]
    for _ in range(_LISTING_SPLIT_DEPTH):
        listings = (
            file_system.get_file_info(fs.FileSelector(root + path))
            for path in levels[-1]
        )
        subfolders = (
            e.path
            for listing in listings
            for e in listing
            if e.type == fs.FileType.Directory
        )
        levels.append([f"{path[len(root) :]}/" for path in subfolders])
    return [path for level in levels for path in level]


def _list(uri: str, paths: Sequence[str]) -> Iterator[pa.RecordBatch]:
    file_system, root = _open_filesystem(uri)
    for path in paths:
        selector = fs.FileSelector(
            root + path, True, recursive=path.count("/") == _LISTING_SPLIT_DEPTH
        )
        files = (
            entry for entry in file_system.get_file_info(selector) if entry.is_file
        )
        for batch in batched(files, _NAMES_PER_BATCH):
            filenames = [file.path[len(root) :] for file in batch]
            yield pa.record_batch(
                {"filename": filenames, "size": [file.size for file in batch]}
            )


def _read(
    uri: str, split_bytes: int, filenames: pa.Array, starts: pa.Array
) -> Iterator[bytes]:
    """Yield the lines that start in each split, or empty bytes if its start offset is null."""
    file_system, root = _open_filesystem(uri)
    for filename, start in zip(filenames.to_pylist(), starts.to_pylist()):
        if start is None:
            yield b""
            continue
        with io.BufferedReader(file_system.open_input_file(root + filename)) as file:
            if start:
                file.seek(start - 1)
                file.readline(split_bytes + 1)
            body = file.read(start + split_bytes - file.tell())
            yield body + file.readline() if body and not body.endswith(b"\n") else body
