"""Storage layout of a deployment: the input dataset and the output warehouse."""

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook.functions.naming import to_table_name
from rollbook.operators.relational import create_empty_df
from rollbook.runtime import new_scratch_folder
from rollbook.sources import schemas
from rollbook.sources.location import Location
from rollbook.sources.raw import GroupedExport, RawSource, RawStore
from rollbook.sources.rules import RuleBook
from rollbook.sources.table import ScopedTable, Table

PRODUCTION = "prod"
TABLE_LAYERS = ("seed", "stage", "build", "wh", "audit")


class Warehouse:
    """The layers that jobs write to: the ``raw`` store and the ``TABLE_LAYERS``.

    Outside production each layer's folder is prefixed with the environment, as in ``dev_raw``, so
    non-production runs cannot modify production tables.
    """

    def __init__(self, root: Location, environment: str = PRODUCTION) -> None:
        self.root = root
        self.spark = root.spark
        self.environment = environment

    @classmethod
    def at(
        cls, spark: SparkSession, root: str | None, environment: str = PRODUCTION
    ) -> "Warehouse":
        """Return the warehouse at ``root``, or a new one in scratch space if ``root`` is None."""
        return cls(
            Location(spark, root) if root else new_scratch_folder(spark), environment
        )

    @property
    def is_production(self) -> bool:
        return self.environment == PRODUCTION

    @property
    def raw(self) -> RawStore:
        return RawStore(self.layer("raw"))

    @property
    def load_log(self) -> Table:
        """The audit log of API pulls that loaded data."""
        return self.table("audit", "load_log")

    @property
    def code_lists(self) -> Table:
        """The staging table shared by all descriptor endpoints."""
        return self.table("stage", "descriptors")

    def layer(self, name: str) -> Location:
        return self.root / (
            name if self.is_production else f"{self.environment}_{name}"
        )

    def table(self, layer: str, name: str) -> Table:
        return Table(self.layer(layer) / name)

    def scoped_table(self, layer: str, name: str) -> ScopedTable:
        return ScopedTable(self.layer(layer) / name)

    def staging_table(self, resource: str) -> Table:
        return self.table("stage", to_table_name(resource))


class Dataset:
    """A folder of inputs, each loaded lazily on first access."""

    def __init__(
        self, spark: SparkSession, folder: str, environment: str = PRODUCTION
    ) -> None:
        self.spark = spark
        self.folder = Location(spark, folder)
        self.environment = environment

    @cached_property
    def raw(self) -> RawSource:
        """The raw store in ``raw/`` if it exists, otherwise the ``raw_<group>.parquet`` tables."""
        store = self.folder / "raw"
        return (
            RawStore(store).pinned() if store.exists() else GroupedExport(self.folder)
        )

    @cached_property
    def rules(self) -> RuleBook:
        """The rules from ``rule_lines.parquet``, ``rules/`` and ``<environment>_rules/``.

        Each source is optional, and a file in a later one overrides the table of the same name.
        """
        folders = [
            self.folder / name for name in ("rules", f"{self.environment}_rules")
        ]
        folders = [folder for folder in folders if folder.exists()]
        if folders and not (self.folder / "rule_lines.parquet").exists():
            base_rules = RuleBook(
                lambda: create_empty_df(self.spark, schemas.RULE_LINES_SCHEMA)
            )
        else:
            base_rules = RuleBook(
                lambda: self._parquet("rule_lines", schemas.RULE_LINES_SCHEMA)
            )
        return reduce(RuleBook.with_files, folders, base_rules)

    @cached_property
    def endpoints(self) -> DataFrame:
        """The endpoint catalog from ``endpoints.csv``, falling back to ``endpoints.parquet``."""
        csv_file = self.folder / "endpoints.csv"
        if csv_file.exists():
            return _read_catalog(csv_file)
        return self._parquet("endpoints", schemas.ENDPOINTS_SCHEMA)

    @cached_property
    def landed_files(self) -> DataFrame:
        """An archive of landed files, one row per file."""
        return self._parquet("landed_files", schemas.LANDED_FILES_SCHEMA)

    @cached_property
    def api_changes(self) -> DataFrame:
        """A replica of the source APIs' change logs."""
        return self._parquet("api_changes", schemas.API_CHANGES_SCHEMA)

    @cached_property
    def load_log(self) -> DataFrame:
        """The load log from ``load_log.parquet``, falling back to a warehouse in this folder."""
        warehouse_log = Warehouse(self.folder).load_log
        if warehouse_log.exists() and not (self.folder / "load_log.parquet").exists():
            return warehouse_log.read()
        return self._parquet("load_log", schemas.LOAD_LOG_SCHEMA)

    def _parquet(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            (self.folder / f"{name}.parquet").literal
        )


def _read_catalog(file: Location) -> DataFrame:
    catalog = file.spark.read.csv(
        file.literal,
        schemas.ENDPOINTS_SCHEMA,
        header=True,
        enforceSchema=False,
        multiLine=True,
        escape='"',
        mode="FAILFAST",
    )
    # File and table names omit the namespace, so a duplicate endpoint name would load rows twice.
    if duplicate := catalog.groupBy("name").count().where("count > 1").first():
        raise ValueError(
            f"{file.uri} lists the endpoint {duplicate.name!r} more than once"
        )
    return catalog
