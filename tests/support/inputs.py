"""Builders for small test input directories. All people and IDs in the tests are fictional."""

import itertools
import json
from collections import Counter, defaultdict
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.sources import schemas
from rollbook.sources.dataset import Dataset
from rollbook.sources.location import Location
from rollbook.sources.resources import EXPORTS, RESOURCES

_SCHEMAS = {
    **dict.fromkeys(
        (*EXPORTS, "raw_deletes", "raw_descriptors"), schemas.ENVELOPE_SCHEMA
    ),
    "endpoints": schemas.ENDPOINTS_SCHEMA,
    "rule_lines": schemas.RULE_LINES_SCHEMA,
    "landed_files": schemas.LANDED_FILES_SCHEMA,
    "api_changes": schemas.API_CHANGES_SCHEMA,
    "load_log": schemas.LOAD_LOG_SCHEMA,
}

# Maps each shorthand keyword argument to its (reference field, nested key) pair.
_REFERENCES = {
    "student": ("studentReference", "studentUniqueId"),
    "school": ("schoolReference", "schoolId"),
    "org": ("educationOrganizationReference", "educationOrganizationId"),
    "staff": ("staffReference", "staffUniqueId"),
    "section": ("sectionReference", "sectionIdentifier"),
    "course": ("courseReference", "courseCode"),
    "incident": ("incidentReference", "incidentIdentifier"),
}


def day(day_number: int) -> date:
    """Return a date in the 2024 school year, where day 1 is 1 September 2023."""
    return date(2023, 8, 31) + timedelta(days=day_number)


def pull_time(pull_number: int) -> datetime:
    return datetime(2024, 1, 1, 2, tzinfo=UTC) + timedelta(days=pull_number)


def uri(code: str, host: str = "core.example") -> str:
    return f"uri://{host}/SomeDescriptor#{code}"


def create_df(spark: SparkSession, schema: str | StructType, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def rows(df: DataFrame, columns: str) -> Counter:
    """Collect the space-separated ``columns`` as a multiset of row tuples."""
    column_names = columns.split()
    return Counter(tuple(row[name] for name in column_names) for row in records(df))


def multiset(*expected) -> Counter:
    return Counter(row if isinstance(row, tuple) else (row,) for row in expected)


class InputBuilder:
    """Accumulates rows for each input table and writes them to a new directory on demand."""

    def __init__(self, spark: SparkSession, root: Path) -> None:
        self.spark = spark
        self.root = root
        self.tables = defaultdict(list)
        self._numbers = itertools.count(1)

    def add(
        self,
        name,
        text=None,
        *,
        pull=1,
        tenant="north",
        year=2024,
        table=None,
        **fields,
    ):
        """Add a raw row whose payload is ``text``, or else ``fields`` as JSON with a default ID."""
        row_number = next(self._numbers)
        payload = {"id": f"record-{row_number}"}
        for key, value in fields.items():
            field_name, nested_key = _REFERENCES.get(key, (key, None))
            payload[field_name] = {nested_key: value} if nested_key else value
        row = {
            "filename": f"{tenant}/{year}/{pull}/{name}",
            "file_row_number": row_number,
            "tenant_code": tenant,
            "api_year": year,
            "pull_date": pull_time(pull).date(),
            "pull_timestamp": pull_time(pull),
            "name": name,
            "v": json.dumps(payload, default=str) if text is None else text,
        }
        self.tables[table or RESOURCES[name].export].append(row)
        return row

    def delete(self, name, record_id, **kwargs):
        return self.add(name, table="raw_deletes", id=record_id, **kwargs)

    def rules(self, name, *lines):
        for line_number, line in enumerate(("header", *lines), 1):
            row = {"rule_table": name, "line_number": line_number, "line": line}
            self.tables["rule_lines"].append(row)

    def endpoint(self, name, **overrides):
        defaults = {"enabled": True, "fetch_deletes": True, "is_required": False}
        self.tables["endpoints"].append(
            {"name": name, "namespace": "core", **defaults, **overrides}
        )

    def change(self, version, name, text, is_delete=False, tenant="north"):
        feed_key = {
            "tenant_code": tenant,
            "api_year": 2024,
            "name": name,
            "is_delete": is_delete,
        }
        self.tables["api_changes"].append(
            {**feed_key, "change_version": version, "v": text}
        )

    def logged_run(self, name, status="success", **columns):
        feed_key = {
            "tenant_code": "north",
            "api_year": 2024,
            "name": name,
            "is_delete": False,
        }
        log_entry = {
            "run_id": next(self._numbers),
            **feed_key,
            "status": status,
            **columns,
        }
        self.tables["load_log"].append(log_entry)
        return log_entry

    def write(self) -> str:
        data_dir = self.root / str(next(self._numbers))
        data_dir.mkdir(parents=True)
        for name, schema in _SCHEMAS.items():
            write_parquet(data_dir / f"{name}.parquet", schema, self.tables[name])
        return str(data_dir)

    def dataset(self) -> Dataset:
        return Dataset(self.spark, self.write())

    def run(self, query, **options) -> DataFrame:
        return query(self.spark, self.write(), **options)


def write_parquet(path: Path, schema: StructType, table_rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(table_rows, to_arrow_schema(schema)), path)


class Inbox:
    """A landing directory where tests write files for ingestion."""

    def __init__(self, spark: SparkSession, root: Path) -> None:
        root.mkdir()
        self.root = root
        self.location = Location(spark, str(root))
        self._numbers = itertools.count(1)

    def land(
        self, endpoint: str, content: str, pull: int = 1, tenant: str = "north"
    ) -> str:
        landing_dir = (
            f"landing/{tenant}/2024/{pull_time(pull):%Y%m%dT%H%M%S}/{endpoint}"
        )
        return self.put(f"{landing_dir}/{next(self._numbers):04d}.jsonl", content)

    def put(self, filename: str, content: str) -> str:
        path = self.root / filename
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())
        return filename


class Stop(Exception):
    """Raised by tests to simulate a job being killed at a specific point."""


def stop(*args, **kwargs):
    raise Stop
