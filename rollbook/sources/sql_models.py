"""User-defined Spark SQL models that reference warehouse tables as ``{layer.table}``."""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rollbook.sources.dataset import Warehouse
from rollbook.sources.location import Location

_TABLE_REF_PATTERN = re.compile(r"\{([a-z]+)\.(\w+)\}")
_KEY_LINE_PATTERN = re.compile(r"^-- key:(.+)$", re.MULTILINE)


@dataclass(frozen=True)
class SqlModel:
    """A SQL query that a build materializes as a table if its ``key`` is unique and non-null."""

    name: str
    key: tuple[str, ...]
    statement: str
    layer: str = "wh"

    @property
    def inputs(self) -> list[tuple[str, str]]:
        """The ``(layer, name)`` of each table the statement references."""
        return _find_table_refs(self.statement)


def read_sql_models(directory: Location) -> list[SqlModel]:
    """Load models from a directory's ``<name>.sql`` files. A missing directory yields no models.

    Each file declares its key in a ``-- key: a, b?`` line, where ``?`` marks a nullable column.
    A numeric prefix, as in ``10_name.sql``, is stripped from the table name.
    """
    models = []
    for filename in directory.names():
        if name_match := re.fullmatch(r"(?:[0-9]+_)?(\w+)\.sql", filename):
            statement = (directory / filename).read_bytes().decode()
            if not (key_match := _KEY_LINE_PATTERN.search(statement)):
                raise ValueError(f"{filename} lacks a line '-- key: <columns>'")
            models.append(
                SqlModel(
                    name_match[1],
                    tuple(map(str.strip, key_match[1].split(","))),
                    statement,
                )
            )
    return models


def run_sql(
    warehouse: Warehouse,
    statement: str,
    read_table: Callable[[str, str], DataFrame] | None = None,
) -> DataFrame:
    """Run a statement, resolving table references with ``read_table`` or else to live tables."""
    for layer, name in _find_table_refs(statement):
        df = (
            read_table(layer, name)
            if read_table
            else warehouse.table(layer, name).read()
        )
        df.createOrReplaceTempView(f"{layer}__{name}")
    return warehouse.spark.sql(_TABLE_REF_PATTERN.sub(r"\1__\2", statement))


def _find_table_refs(statement: str) -> list[tuple[str, str]]:
    return sorted(set(_TABLE_REF_PATTERN.findall(statement)))
