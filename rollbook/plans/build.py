"""Build the warehouse, either in full or incrementally for the tenant-years that changed.

Both modes use the same job. Each model's table is partitioned by scope and commits a digest of each
scope's inputs atomically with its rows. A later run therefore recomputes only the changed scopes,
an interrupted run leaves metadata and data consistent, and the result equals a full rebuild.
Changing rules or settings invalidates every scope.
"""

import logging
import operator
import threading
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import partial
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.naming import to_table_name
from rollbook.grain import SCOPE_KEY, Scope, in_scopes
from rollbook.operators.attendance import repartition_cards
from rollbook.operators.relational import create_literal_df, union_all
from rollbook.plans import release
from rollbook.plans.catalog import MODELS, Model, WarehouseModel, resolve_build_order
from rollbook.plans.load import (
    load_rules,
    get_rule_report_table,
    get_stored_rules,
    reuse_unchanged_rules,
)
from rollbook.plans.models import Models, digest
from rollbook.plans.publish import KeyCheckResult, check_keys, count_bad_keys
from rollbook.plans.shared import SharedResultCache
from rollbook.plans.stage import copy_staging_tables, stage_resources, staged_rows
from rollbook.runtime import materialize, run_concurrently
from rollbook.sources.dataset import Warehouse
from rollbook.sources.resources import PROGRAM_FAMILIES
from rollbook.sources.rules import RuleBook
from rollbook.sources.sql_models import SqlModel, run_sql
from rollbook.sources.table import Table, TableVersion

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BuildOptions:
    """Options for a build. ``models`` limits it to the named models and their dependencies.

    A ``full`` run also rewrites the rule and staging tables. With ``as_release``, all models are
    published atomically, and only if all of them pass. A release reuses up-to-date rule and staging
    tables, such as those from a rejected attempt on the same data.

    Sequential full builds of the same raw data reuse common results when given the same ``shared``
    cache. A retried release therefore writes and validates only the models that differ from the
    previous attempt. SQL models are always run.

    Staging does not depend on rules, so an environment that tests rule changes can set another as
    its ``base`` and copy that environment's up-to-date staging tables instead of recomputing them.
    """

    models: Collection[str] | None = None
    full: bool = True
    as_release: bool = False
    shared: SharedResultCache | None = None
    base: Warehouse | None = None


class ModelRun(NamedTuple):
    """The result of building one model: ``success``, ``unchanged``, ``failed`` or ``skipped``.

    ``row_count`` and ``bad_keys`` cover only the rows written, which are those in ``scopes``.
    """

    model: str
    layer: str
    status: str
    row_count: int | None = None
    bad_keys: int | None = None
    message: str | None = None
    scopes: Sequence[Scope] = ()


class BuildError(RuntimeError):
    """Raised when any model fails or is skipped. ``runs`` holds each model's result."""

    def __init__(self, runs: Sequence[ModelRun]) -> None:
        errors = [
            f"{run.model} {run.status}: {run.message}" for run in runs if run.message
        ]
        super().__init__("; ".join(errors))
        self.runs = runs


def build(
    warehouse: Warehouse,
    source: Models,
    sql_models: Sequence[SqlModel] = (),
    options: BuildOptions = BuildOptions(),
) -> list[ModelRun]:
    """Bring the models in enabled domains, and the ``sql_models``, up to date.

    A model is published only if its key is unique and non-null. If one fails, its previous version
    stays live, downstream models are skipped, the rest are built, and ``BuildError`` is raised. In
    production, every result except ``unchanged`` is appended to ``audit/model_runs``.
    """
    started_at = datetime.now(UTC)
    levels = _plan_build_levels(warehouse, source, sql_models, options)
    release_number = (
        release.reserve_release_number(warehouse) if options.as_release else None
    )
    ordered_models = [model for level in levels for model in level]
    runner = _BuildRunner(warehouse, source, ordered_models, options)
    runs = run_concurrently(warehouse.spark, runner.update, ordered_models)
    all_built = len(runner.built) == len(runs)
    reportable_runs = [r for r in runs if r.status != "unchanged"]
    if release_number and all_built and reportable_runs:
        release.publish_release(warehouse, release_number, runner.built)
    if warehouse.is_production and reportable_runs:
        _log_model_runs(warehouse, reportable_runs, started_at)
    if not all_built:
        raise BuildError(runs)
    return runs


def count_rows_per_scope(warehouse: Warehouse, runs: Sequence[ModelRun]) -> DataFrame:
    """Count the stored rows of each built model per tenant and year."""

    def read_labelled_rows(run: ModelRun) -> DataFrame:
        model_df = warehouse.table(run.layer, run.model).read()
        return model_df.selectExpr(
            f"'{run.model}' AS model", *SCOPE_KEY, f"'{run.layer}' AS layer"
        )

    rows = union_all(run_concurrently(warehouse.spark, read_labelled_rows, runs))
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("row_count"))


def _plan_build_levels(
    warehouse: Warehouse,
    source: Models,
    sql_models: Sequence[SqlModel],
    options: BuildOptions,
) -> list[list[Model]]:
    if unknown := set(options.models or ()) - {
        *MODELS,
        *(model.name for model in sql_models),
    }:
        raise ValueError(f"unknown models: {', '.join(sorted(unknown))}")
    disabled_domains = source.settings.switches.disabled_domains
    models = [
        *(model for model in MODELS.values() if model.domain not in disabled_domains),
        *sql_models,
    ]
    source_tables = {
        ("stage", to_table_name(name)) for name in source.settings.resources
    }
    source_tables |= {("seed", name) for name in source.rules.layouts}

    def is_available(layer: str, name: str) -> bool:
        return (layer, name) in source_tables or warehouse.table(layer, name).exists()

    return resolve_build_order(models, options.models, is_available)


class _PendingWrite(NamedTuple):
    """The rows to write for ``scopes``. Other scopes are preserved unless ``whole`` is set."""

    rows: DataFrame
    notes: dict[str, Any]
    scopes: Sequence[Scope] = ()
    whole: bool = True


class _BuildRunner:
    """Runs one build. ``built`` holds each finished model's validated version, published or not."""

    def __init__(
        self,
        warehouse: Warehouse,
        source: Models,
        selected_models: Sequence[Model],
        options: BuildOptions,
    ) -> None:
        self.warehouse = warehouse
        self.options = options
        self.built: dict[tuple[str, str], TableVersion] = {}
        self._finished = {
            (model.layer, model.name): threading.Event() for model in selected_models
        }
        self._cards = {}
        self._cards_lock = threading.Lock()
        self._is_forced = options.full and not options.as_release
        # Only a full build can use the cache, as it reads all its rules from immutable folders.
        self._raw_version = source.raw.version()
        self._shared = options.shared if options.full and self._raw_version else None

        builtin_models = [
            model for model in selected_models if isinstance(model, WarehouseModel)
        ]
        self._resources = {name for model in builtin_models for name in model.resources}
        volumes = source.volumes(
            self._resources, any(model.reads_code_lists() for model in builtin_models)
        )
        tasks = [
            lambda: sorted(map(tuple, self._once("volumes", volumes, volumes.collect))),
            source.fingerprint,
        ]
        self._volumes, self._fingerprint = run_concurrently(
            warehouse.spark, operator.call, tasks
        )

        input_tables = {table for model in selected_models for table in model.inputs}
        tasks = [
            lambda: self._rules(source, input_tables),
            lambda: self._staged(source, input_tables),
        ]
        rules, staged = run_concurrently(warehouse.spark, operator.call, tasks)
        if options.base:
            rules = reuse_unchanged_rules(options.base, source.rules, rules)
        self._models = source.from_stored(rules, staged)

    def update(self, model: Model) -> ModelRun:
        """Rewrite a model's stale data, validate it, and publish it unless building a release.

        Blocks only on the model's upstream dependencies, whose updates must be started first.
        """
        run = ModelRun(model.name, model.layer, "failed")
        dependencies = [table for table in model.inputs if table in self._finished]
        try:
            for table in dependencies:
                self._finished[table].wait()
            if missing := [
                name for layer, name in dependencies if (layer, name) not in self.built
            ]:
                return run._replace(
                    status="skipped", message=f"needs {', '.join(missing)}"
                )
            return self._update(model, run)
        except (PySparkException, Py4JJavaError) as error:
            _log.exception("could not build %s", model.name)
            return run._replace(message=str(error))
        finally:
            self._finished[model.layer, model.name].set()

    def _update(self, model: Model, run: ModelRun) -> ModelRun:
        table_id = (model.layer, model.name)
        is_sql = isinstance(model, SqlModel)
        table = (self.warehouse.table if is_sql else self.warehouse.scoped_table)(
            *table_id
        ).pinned()
        previous_metadata = {} if self.options.full else table.notes()
        pending = (
            self._sql_work(model, previous_metadata)
            if is_sql
            else self._scope_work(model, previous_metadata)
        )
        if pending is None:
            self.built[table_id] = table.required_version()
            return run._replace(status="unchanged")

        write = partial(_write_and_check_draft, table, model, pending.rows)
        cache_key = table.location.uri
        draft, key_check, bad_keys = (
            write() if is_sql else self._once(cache_key, pending.rows, write)
        )
        draft = replace(draft, notes=pending.notes)
        run = run._replace(
            row_count=key_check.rows, bad_keys=bad_keys, scopes=pending.scopes
        )
        if not key_check.passed:
            error_message = f"{key_check.null_keys} null and {key_check.repeated_keys} repeated keys"
            return run._replace(message=error_message)
        version = (
            draft if pending.whole else table.with_other_scopes(draft, pending.scopes)
        )
        if not self.options.as_release:
            table.publish(version)
        self.built[table_id] = version
        return run._replace(status="success")

    def _once[Result](
        self, cache_key: str, rows: DataFrame, compute: Callable[[], Result]
    ) -> Result:
        if self._shared is None:
            return compute()
        return self._shared.once((cache_key, self._raw_version), rows, compute)

    def _scope_work(
        self, model: WarehouseModel, previous_metadata: dict[str, Any]
    ) -> _PendingWrite | None:
        scope_digests = self._marks(model)
        metadata = {"fingerprint": self._fingerprint, "marks": sorted(scope_digests)}
        is_full_rebuild = previous_metadata.get("fingerprint") != self._fingerprint
        previous_digests = (
            set() if is_full_rebuild else set(map(tuple, previous_metadata["marks"]))
        )
        scopes = sorted(
            {Scope(*entry[:2]) for entry in scope_digests ^ previous_digests}
        )
        if not is_full_rebuild and not scopes:
            return None
        return _PendingWrite(
            self._rows(model, None if is_full_rebuild else tuple(scopes)),
            metadata,
            scopes,
            is_full_rebuild,
        )

    def _sql_work(
        self, model: SqlModel, previous_metadata: dict[str, Any]
    ) -> _PendingWrite | None:
        """Plan a full rebuild if the model or any input changed, since SQL may combine scopes."""
        input_digest = digest(
            model, [self._version(*table).folders for table in model.inputs]
        )
        if previous_metadata.get("mark") == input_digest:
            return None
        return _PendingWrite(
            run_sql(self.warehouse, model.statement, self._read), {"mark": input_digest}
        )

    def _marks(self, model: WarehouseModel) -> set[tuple[str, int, str]]:
        """Return each scope that has input for the model, with a digest of its input volumes."""
        resources = model.all_resources()
        volumes_by_scope = defaultdict(list)
        for tenant_code, api_year, name, *volume in self._volumes:
            if name in resources or (
                name not in self._resources and model.reads_code_lists()
            ):
                volumes_by_scope[tenant_code, api_year].append((name, volume))
        return {
            (*scope, digest(volumes)) for scope, volumes in volumes_by_scope.items()
        }

    def _sizes(self, scopes: Collection[Scope] | None = None) -> dict[str, int]:
        """Count raw rows and tombstones per input resource, optionally limited to ``scopes``."""
        row_counts = dict.fromkeys(self._resources, 0)
        selected_scopes = set(scopes or ())
        for tenant_code, api_year, name, row_count, _ in self._volumes:
            if name in row_counts and (
                scopes is None or (tenant_code, api_year) in selected_scopes
            ):
                row_counts[name] += row_count
        return row_counts

    def _rows(
        self, model: WarehouseModel, scopes: tuple[Scope, ...] | None
    ) -> DataFrame:
        models = self._models
        if scopes is not None:
            scoped_models = models.where(in_scopes(scopes))
            resource_names = [
                name
                for name in model.resources
                if name not in _get_disabled_resources(models)
            ]
            staged = staged_rows(scoped_models, resource_names, self._sizes(scopes))
            models = scoped_models.from_stored(scoped_models.rules, staged)
        inputs = {name: self._read(layer, name, scopes) for layer, name in model.inputs}
        if model.reads_cards:
            with self._cards_lock:
                if scopes not in self._cards:
                    self._cards[scopes] = self._stored_cards(models, inputs)
            cards = self._cards[scopes]
            inputs["school_cards"] = (
                repartition_cards(cards) if model.expands_cards else cards
            )
        return getattr(models.reading(**inputs), model.name)

    def _stored_cards(self, models: Models, inputs: dict[str, DataFrame]) -> DataFrame:
        write = partial(materialize, models.reading(**inputs).school_cards)
        # Each environment stores its own inputs, so key the cache on the query plan from staging.
        return (
            self._once("cards", models.school_cards, write) if self._shared else write()
        )

    def _version(self, layer: str, name: str) -> TableVersion:
        return (
            self.built.get((layer, name))
            or self.warehouse.table(layer, name).required_version()
        )

    def _read(
        self, layer: str, name: str, scopes: Collection[Scope] | None = None
    ) -> DataFrame:
        table = self.warehouse.scoped_table(layer, name)
        version = self._version(layer, name)
        return (
            table.read_version(version)
            if scopes is None
            else table.read_scopes(scopes, version)
        )

    def _rules(
        self, source: Models, input_tables: Collection[tuple[str, str]]
    ) -> RuleBook:
        """Return the rules. Incremental runs write rule tables only if in use and changed."""
        if not self._is_forced and (
            stored_rules := get_stored_rules(self.warehouse, source.rules)
        ):
            return stored_rules
        report_table = get_rule_report_table(self.warehouse)
        uses_rule_tables = report_table.exists() or any(
            layer == "seed" for layer, _ in input_tables
        )
        if self.options.full or (
            uses_rule_tables
            and report_table.notes() != {"checksum": source.rules.checksum}
        ):
            return load_rules(self.warehouse, source.rules)
        return source.rules

    def _staged(
        self, source: Models, input_tables: Collection[tuple[str, str]]
    ) -> dict[str, DataFrame]:
        """Return staged data. Incremental runs write only the stale tables that SQL models read."""
        get_staging_table = self.warehouse.staging_table
        resource_names = {
            name
            for name in source.settings.resources
            if ("stage", to_table_name(name)) in input_tables
        }
        if self.options.full:
            resource_names |= self._resources - _get_disabled_resources(source)
        up_to_date = {
            n
            for n in resource_names
            if not self._is_forced and source.is_staged_in(get_staging_table(n), n)
        }
        base = self.options.base
        copied = (
            copy_staging_tables(
                base, self.warehouse, source, resource_names - up_to_date
            )
            if base
            else {}
        )
        if stale := sorted(resource_names - up_to_date - copied.keys()):
            stage_resources(self.warehouse, source, stale, self._sizes())
        return {
            name: copied.get(name, get_staging_table(name)).read()
            for name in resource_names
        }


def _write_and_check_draft(
    table: Table, model: Model, rows: DataFrame
) -> tuple[TableVersion, KeyCheckResult, int]:
    """Write a draft and validate its keys. Return the draft, the result and the bad key count."""
    draft = table.write_draft(
        rows, isinstance(model, WarehouseModel) and model.expands_cards
    )
    draft_df = table.read_version(draft)
    key_check = check_keys(draft_df, model.key)
    return draft, key_check, count_bad_keys(draft_df, model.key, key_check)


def _get_disabled_resources(models: Models) -> set[str]:
    """Return the resources of disabled program families, which no model should read."""
    return set(PROGRAM_FAMILIES.values()) - set(models.program_families.values())


def _log_model_runs(
    warehouse: Warehouse, runs: Sequence[ModelRun], started_at: datetime
) -> None:
    warehouse.table("audit", "model_runs").append(
        create_literal_df(
            warehouse.spark,
            (run._asdict() | {"scopes": len(run.scopes)} for run in runs),
            "model string, layer string, status string, row_count bigint, bad_keys bigint, "
            "message string, scopes int",
        ).withColumn("started_at", F.lit(started_at))
    )
