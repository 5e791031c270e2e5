"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import importlib
import inspect
import pkgutil
import tomllib
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rollbook import queries
from rollbook.grain import RESOURCE, Scope
from rollbook.operators.relational import create_empty_df
from rollbook.plans import (
    build,
    compare,
    extract,
    load,
    merge,
    refresh,
    retention,
    scaffold,
    stage,
)
from rollbook.plans.models import Models
from rollbook.plans.reconcile import reconcile
from rollbook.runtime import start_session
from rollbook.settings import DEFAULTS, load_settings
from rollbook.sources import api
from rollbook.sources.dataset import PRODUCTION, TABLE_LAYERS, Dataset, Warehouse
from rollbook.sources.http import Connection, HttpTransport
from rollbook.sources.location import Location
from rollbook.sources.schemas import API_CHANGES_SCHEMA
from rollbook.sources.sql_models import SqlModel, read_sql_models, run_sql
from rollbook.sources.table import WriteConflict
from rollbook.streaming import records
from rollbook.streaming.base import StreamOptions
from rollbook.streaming.landing import stream_inbox
from rollbook.streaming.load_health import stream_daily_health


def query_catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of ``rollbook.queries``, keyed by name."""
    module_infos = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    modules = [
        importlib.import_module(module.name)
        for module in module_infos
        if not module.ispkg
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


class Commands:
    """Subcommand handlers, configured with the paths and settings from the parsed arguments."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace) -> None:
        self.spark = spark
        self.args = args
        self.settings = load_settings(args.settings) if args.settings else DEFAULTS
        self.dataset = Dataset(spark, args.data, args.environment)
        self.warehouse = Warehouse.at(
            spark, args.warehouse or args.data, args.environment
        )

    def init(self) -> None:
        """Initialize a deployment with an endpoint catalog and empty rule file templates."""
        for name in scaffold.scaffold_project(self.dataset.folder, self.settings):
            print(f"wrote {name}")

    def query(self) -> None:
        """Run a predefined query and show its first rows or write the full result as Parquet."""
        if not self.warehouse.is_production:
            raise SystemExit(
                "queries use the production layers; try them with another --warehouse"
            )
        query_fn = query_catalog()[self.args.name]
        kwargs = {
            "settings": self.args.settings and self.settings,
            "root": self.warehouse.root.uri,
        }
        parameters = inspect.signature(query_fn).parameters
        options = {
            name: value
            for name, value in kwargs.items()
            if value and name in parameters
        }
        self._deliver(query_fn(self.spark, self.args.data, **options))

    def sql(self) -> None:
        """Run Spark SQL over stored tables, which are named like {wh.chronic_absence}."""
        self._deliver(run_sql(self.warehouse, self.args.statement))

    def extract(self) -> None:
        """Pull new changes from the source APIs into the raw tables."""
        transport = self._transport()
        options = extract.ExtractOptions(
            self.args.scope,
            not self.args.full,
            self.args.code_lists,
            self.args.max_requests,
        )
        loaded_df = extract.extract(
            self.warehouse,
            transport,
            self.dataset.endpoints,
            options,
            settings=self.settings,
        )
        loaded_df.selectExpr(
            "count(*) AS feeds", "coalesce(sum(rows_loaded), 0) AS rows"
        ).show()

    def load(self) -> None:
        """Load new inbox files into the raw tables, once or continuously."""
        store = self.warehouse.raw
        endpoints = self.dataset.endpoints
        if self.args.watch:
            options = StreamOptions(
                self.warehouse.layer("checkpoints") / "inbox", self.args.watch
            )
            stream_inbox(
                store, self._inbox, endpoints, options, self.settings
            ).awaitTermination()
        else:
            load_id = load.load_inbox(store, self._inbox, endpoints, self.settings)
            print(f"completed load {load_id}" if load_id else "nothing new to load")

    def stage(self) -> None:
        """Write staging tables for the given resources (default: all, plus the code lists)."""
        if not self.args.resources:
            load.load_code_lists(
                self.warehouse.code_lists, self._models.raw.descriptors()
            )
        required_resources = load.get_required_resources(
            self.dataset.endpoints, self.settings
        )
        names = self.args.resources or [*self.settings.resources, *required_resources]
        funnel_df = stage.stage_resources(self.warehouse, self._models, names)
        count_cols = funnel_df.drop(*RESOURCE).columns
        totals_df = funnel_df.groupBy("name").sum(*count_cols).toDF("name", *count_cols)
        totals_df.orderBy("name").show(len(names), truncate=False)

    def build(self) -> None:
        """Fully rebuild the warehouse models and the SQL models in models/."""
        options = build.BuildOptions(self.args.models, as_release=self.args.release)
        _print_runs(
            build.build(self.warehouse, self._models, self._sql_models, options)
        )

    def nightly(self) -> None:
        """Load the inbox, then refresh all models for the tenant-years that received rows."""
        runs = refresh.run_nightly(
            self.warehouse,
            self._inbox,
            self.dataset.endpoints,
            self.dataset.rules,
            self.settings,
            self._sql_models,
            build.BuildOptions(self.args.models, self.args.full, self.args.release),
        )
        _print_runs(runs)

    def compare(self) -> None:
        """List the students whose results in this environment differ from production."""
        self._deliver(
            compare.compute_rule_impact(Warehouse(self.warehouse.root), self.warehouse)
        )

    def reconcile(self) -> None:
        """Reconcile build/api_documents against a full extract and show the discrepancies."""
        table = self.warehouse.scoped_table("build", "api_documents")
        findings_table = self.warehouse.table("audit", "reconciliation")
        if not table.exists():
            merge.merge_changes(table, create_empty_df(self.spark, API_CHANGES_SCHEMA))
        snapshot = self._transport(live_only=True)
        reconcile(
            table, findings_table, snapshot, self.dataset.endpoints, self.args.scope
        )
        findings_table.read().groupBy("finding").count().show()

    def compact(self) -> None:
        """Drop superseded changes from the tables that merges and streams append to."""
        for name in self.warehouse.layer("build").names():
            table = self.warehouse.scoped_table("build", name)
            if table.exists() and table.required_version().newest_by:
                print(
                    f"{name}: {len(merge.compact(table, self.args.batches))} tenant-years"
                )

    def stream(self) -> None:
        """Incrementally update a table from Parquet files arriving in a directory."""
        job = self.args.job
        source_dir = Location(self.spark, self.args.arrivals)
        options = StreamOptions(
            self.warehouse.layer("checkpoints") / job, self.args.watch
        )
        if job == "load_health":
            query = stream_daily_health(
                self.warehouse.table("audit", job), source_dir, options
            )
        else:
            raw_streams = [
                records.read_raw_stream(source_dir / subdir, options)
                for subdir in ("copies", "tombstones")
            ]
            if job == "current_records":
                table = self.warehouse.scoped_table("build", job)
                query = records.stream_current_records(table, *raw_streams, options)
            else:
                rules = self.dataset.rules["attendance_events"]
                query = records.stream_absence_totals(
                    self.warehouse, *raw_streams, rules, options, self.settings
                )
        query.awaitTermination()

    def purge(self) -> None:
        """Remove expired rows from the run log and the build audit."""
        for name in ("load_log", "model_runs"):
            table = self.warehouse.table("audit", name)
            if table.exists():
                counts_df = retention.purge_expired(
                    table, datetime.now(UTC), self.args.days, self.args.dry_run
                )
                print(f"{name}: {counts_df.first().expired_rows} expired rows")

    def unused(self) -> None:
        """List directories of superseded table versions, safe to delete once no job reads them."""
        for layer in TABLE_LAYERS:
            for name in self.warehouse.layer(layer).names():
                for folder in self.warehouse.table(layer, name).unused_folders():
                    print(folder)

    def _deliver(self, result_df: DataFrame) -> None:
        if self.args.output:
            result_df.write.parquet(self.args.output)
        else:
            result_df.show(self.args.rows, truncate=False)

    def _transport(self, live_only: bool = False) -> api.Transport:
        if self.args.connections:
            return HttpTransport(self.spark, _read_connections(self.args.connections))
        return api.ChangeLogTransport(self.dataset.api_changes, live_only)

    @property
    def _sql_models(self) -> list[SqlModel]:
        return read_sql_models(self.dataset.folder / "models")

    @property
    def _inbox(self) -> Location:
        return Location(self.spark, self.args.inbox or f"{self.args.data}/inbox")

    @property
    def _models(self) -> Models:
        store = self.warehouse.raw.pinned()
        raw_source = store if store.last_load() else self.dataset.raw
        return Models(self.spark, raw_source, self.dataset.rules, self.settings)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query_fn in query_catalog().items():
            print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")
        return
    spark = SparkSession.getActiveSession() or start_session(args.master)
    try:
        getattr(Commands(spark, args), args.command)()
    except (build.BuildError, extract.SourceError, WriteConflict) as error:
        raise SystemExit(f"{args.command} incomplete: {error}") from error


def _print_runs(runs: Sequence[build.ModelRun]) -> None:
    for run in runs:
        scope_summary = (
            f"{len(run.scopes)} tenant-years recomputed, " if run.scopes else ""
        )
        outcome = (
            run.status
            if run.row_count is None
            else f"{scope_summary}{run.row_count} rows"
        )
        print(f"{run.layer}/{run.model}: {outcome}")


def _read_connections(path: str) -> dict[Scope, Connection]:
    tenants = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    return {
        Scope(tenant_code, int(api_year)): Connection(**connection)
        for tenant_code, years in tenants.items()
        for api_year, connection in years.items()
    }


def _scope(text: str) -> Scope:
    tenant_code, api_year = text.rsplit(":", 1)
    return Scope(tenant_code, int(api_year))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rollbook")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(name: str) -> Callable[..., argparse.Action]:
        add_arg = subparsers.add_parser(
            name, help=getattr(Commands, name).__doc__
        ).add_argument
        add_arg(
            "--data",
            required=True,
            help="folder with the catalog, rules and other inputs",
        )
        add_arg(
            "--warehouse",
            help="folder for the written tables; by default that of --data",
        )
        add_arg(
            "--environment",
            default=PRODUCTION,
            help="any but prod gets layers of its own",
        )
        add_arg("--settings", help="TOML file with business rules and switches")
        add_arg("--master", help="Spark master, unless spark-submit sets it")
        return add_arg

    add_command("init")

    add_query_arg = add_command("query")
    add_sql_arg = add_command("sql")
    add_query_arg("name", choices=query_catalog(), metavar="NAME")
    add_sql_arg("statement")
    for add_arg in (add_query_arg, add_sql_arg, add_command("compare")):
        add_arg("--output", help="new folder to write the result to")
        add_arg("--rows", type=int, default=20)

    add_arg = add_command("extract")
    for add_source_arg in (add_arg, add_command("reconcile")):
        add_source_arg(
            "--connections",
            help="TOML file of APIs; else api_changes.parquet is the source",
        )
        add_source_arg("--scope", type=_scope, action="append", metavar="TENANT:YEAR")
    add_arg(
        "--full", action="store_true", help="ignore change versions and pull everything"
    )
    add_arg(
        "--code-lists", action="store_true", help="also pull the descriptor endpoints"
    )
    add_arg(
        "--max-requests",
        type=int,
        default=api.DEFAULT_MAX_REQUESTS,
        help="at a time, per source",
    )

    add_arg = add_command("load")
    add_arg("--inbox", help="folder that holds landing/; by default inbox/ in --data")
    add_arg(
        "--watch",
        metavar="INTERVAL",
        help='keep running, with a look every "5 minutes" or so',
    )

    add_arg = add_command("stage")
    add_arg("resources", nargs="*", metavar="RESOURCE")

    add_arg = add_command("nightly")
    for add_build_arg in (add_command("build"), add_arg):
        add_build_arg(
            "--models",
            nargs="+",
            metavar="MODEL",
            help="only these and the models they need",
        )
        add_build_arg(
            "--release", action="store_true", help="switch all tables at once, or none"
        )
    add_arg("--inbox", help="folder that holds landing/; by default inbox/ in --data")
    add_arg("--full", action="store_true", help="recompute every tenant-year")

    add_arg = add_command("stream")
    add_arg("job", choices=["current_records", "absence_totals", "load_health"])
    add_arg(
        "--arrivals",
        required=True,
        help="folder with copies/ and tombstones/, or with the log",
    )
    add_arg(
        "--watch",
        metavar="INTERVAL",
        help="keep running; without it, catch up and stop",
    )

    add_arg = add_command("purge")
    add_arg("--days", type=int, default=retention.RETENTION_DAYS)
    add_arg("--dry-run", action="store_true")

    add_arg = add_command("compact")
    add_arg(
        "--batches",
        type=int,
        default=2,
        help="how many a tenant-year must have gathered",
    )

    add_command("unused")
    return parser
