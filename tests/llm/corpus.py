"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.inputs import create_df, records

DOCS_SCHEMA = "doc_id long, text string"

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = """hash position row group start label size count bitmap found copy pool block keep
starts _block _key_hash""".split() + [
    "a.b"
]

_SYLLABLES = "ba re mi tol ka nu shen dor é pli ö ver an the ux".split()


def random_words(rng: random.Random, n_words: int) -> list[str]:
    lengths = rng.choices([1, 2, 3], k=n_words)
    return ["".join(rng.choices(_SYLLABLES, k=length)) for length in lengths]


def edited(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = random_words(rng, rng.randint(1, 2))
    return words


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def documents(
    spark: SparkSession, rows: Iterable, schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that expose name collisions."""
    df = create_df(spark, schema, list(rows)).repartition(3)
    return df.withColumns({name: F.lit("untouched") for name in CONFLICTING_COLUMNS})


def collect_by_id(df: DataFrame, *columns: str, key: str = "doc_id") -> dict:
    """Collect ``columns`` by ID, asserting that duplicate IDs agree and extra columns are unchanged."""
    values_by_id = {}
    for row in records(df):
        values = tuple(row[column] for column in columns)
        assert values_by_id.setdefault(row[key], values) == values
        assert "a.b" not in row or all(
            row[name] == "untouched" for name in CONFLICTING_COLUMNS
        )
    return values_by_id


def min_id_per_component(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a].update(components[b])
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


@contextmanager
def scattered(spark: SparkSession, batch_rows: int = 7) -> Iterator[None]:
    """Simulate large inputs: no partition coalescing, no auto-broadcast joins, tiny Arrow batches."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in overrides:
            spark.conf.unset(key)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
