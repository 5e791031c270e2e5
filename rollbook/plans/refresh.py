"""Nightly job: load new files and incrementally refresh models for the affected tenant-years."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollbook.grain import Scope
from rollbook.plans.build import BuildOptions, ModelRun, build
from rollbook.plans.load import load_inbox
from rollbook.plans.models import Models
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources.dataset import Warehouse
from rollbook.sources.location import Location
from rollbook.sources.rules import RuleBook
from rollbook.sources.sql_models import SqlModel


def refresh_changed(
    warehouse: Warehouse, models: Models, name: str, full: bool = False
) -> Sequence[Scope]:
    """Refresh a model and its upstream dependencies, and return its recomputed scopes."""
    return build(warehouse, models, options=BuildOptions([name], full))[-1].scopes


def run_nightly(
    warehouse: Warehouse,
    inbox: Location,
    endpoints_df: DataFrame,
    rules: RuleBook,
    settings: Settings = DEFAULTS,
    sql_models: Sequence[SqlModel] = (),
    options: BuildOptions = BuildOptions(full=False),
) -> list[ModelRun]:
    """Load newly landed files, then refresh the tables managed by ``build``.

    Each table records the loads it has processed, so an interrupted run is completed by the next
    one, and a run with no new files writes nothing.
    """
    load_inbox(warehouse.raw, inbox, endpoints_df, settings)
    models = Models(warehouse.spark, warehouse.raw.pinned(), rules, settings)
    return build(warehouse, models, sql_models, options)
