"""Utilities for the Spark session, scratch space on shared storage, and concurrent jobs."""

import math
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from rollbook.sources.location import Location

_MAX_CONCURRENT_JOBS = 8

_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A build generates hundreds of classes, far more than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Output tables are partitioned by tenant-year. Listing a few dozen is not worth a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_scratch_roots: dict[tuple[str, str], str] = {}


def start_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with the project defaults, overridden by ``config``."""
    settings = _SESSION_DEFAULTS | (config or {})
    builder = SparkSession.builder.appName("rollbook").config(map=settings)
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily override a Spark setting. Other threads see it, so it must not affect results."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def new_scratch_folder(spark: SparkSession) -> Location:
    """Return a unique path in the shared checkpoint directory, kept until the application exits."""
    checkpoint_dir = _get_checkpoint_dir(spark)
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    if key not in _scratch_roots:
        _scratch_roots[key] = (
            Location(spark, checkpoint_dir).make_temporary_folder("rollbook").uri
        )
    return Location(spark, _scratch_roots[key]) / uuid.uuid4().hex


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rollbook-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Round-trip ``rows`` through shared storage to truncate lineage and survive executor loss."""
    folder = new_scratch_folder(rows.sparkSession)
    rows.write.parquet(folder.uri, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.literal)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count before adaptive execution coalesces small partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Return enough tasks for at most ``rows_per_task`` each, or up to 10x to use idle cores."""
    min_tasks = rows / rows_per_task
    return max(
        1,
        math.ceil(min_tasks),
        min(int(10 * min_tasks), spark.sparkContext.defaultParallelism),
    )


def run_concurrently[Item, Result](
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so executors need not install it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
