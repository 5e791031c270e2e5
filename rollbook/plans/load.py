"""Load landing files, code lists and rule files into stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.naming import is_descriptor_list, to_table_name
from rollbook.operators import code_lists
from rollbook.operators.audits import get_required_endpoints
from rollbook.runtime import materialize
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources import folders, landing
from rollbook.sources.dataset import Warehouse
from rollbook.sources.location import Location
from rollbook.sources.raw import RawStore
from rollbook.sources.rules import RuleBook, build_line_report, parse_typed_rules
from rollbook.sources.table import TableWriteSpec, Table, overwrite_tables


def get_required_resources(
    endpoints_df: DataFrame, settings: Settings = DEFAULTS
) -> list[str]:
    """Return the resources for which the catalog requires a table, even an empty one."""
    required_df = get_required_endpoints(endpoints_df, settings.required_namespace)
    return [row.name for row in required_df.where(~is_descriptor_list()).collect()]


def create_raw_tables(
    store: RawStore, endpoints_df: DataFrame, settings: Settings = DEFAULTS
) -> None:
    """Create the shared tables and the required resource tables if they do not exist."""
    store.create_tables(
        [to_table_name(name) for name in get_required_resources(endpoints_df, settings)]
    )


def load_files(
    store: RawStore, files_df: DataFrame, endpoints_df: DataFrame
) -> int | None:
    """Load files given as ``filename`` and ``body`` columns, and quarantine invalid input.

    Already processed files are skipped. Returns the load ID, or None if there was nothing new.
    Raises ``WriteConflict`` if another load commits concurrently.
    """
    store = store.pinned()
    new_files_df = store.unseen(landing.route_files(files_df, endpoints_df))
    return store.append(
        landing.validate_json_lines(landing.explode_lines(new_files_df))
    )


def load_listed_files(
    store: RawStore,
    inbox: Location,
    listing_df: DataFrame,
    endpoints_df: DataFrame,
    split_bytes: int = folders.SPLIT_BYTES,
) -> int | None:
    """Like ``load_files``, for a listing of ``inbox``. Only new, non-rejected files are opened."""
    store = store.pinned()
    routed_df = landing.route_files(listing_df, endpoints_df).where(
        "size > 0 OR reason IS NOT NULL"
    )
    # New files can arrive at any time, so materialize to keep a retried task from listing again.
    new_files_df = materialize(store.unseen(routed_df))
    if new_files_df.isEmpty():
        return None
    files_to_read_df = new_files_df.withColumn(
        "size", F.expr("IF(reason IS NULL, size, 0)")
    )
    splits_df = folders.read_file_splits(files_to_read_df, inbox, split_bytes)
    return store.append(landing.validate_json_lines(landing.explode_lines(splits_df)))


def load_inbox(
    store: RawStore,
    inbox: Location,
    endpoints_df: DataFrame,
    settings: Settings = DEFAULTS,
    split_bytes: int = folders.SPLIT_BYTES,
) -> int | None:
    """Create missing raw tables and load the new files under ``inbox``. Idempotent."""
    create_raw_tables(store, endpoints_df, settings)
    return load_listed_files(
        store, inbox, folders.list_files(inbox), endpoints_df, split_bytes
    )


def load_code_lists(table: Table, raw_descriptors_df: DataFrame) -> None:
    """Replace the stored codes of each input code list with those from its latest pull.

    Lists that are absent from the input, or whose stored pull is newer, are left unchanged.
    """
    codes_df = code_lists.parse_codes(raw_descriptors_df)
    if table.exists():
        codes_df = codes_df.unionByName(table.read(), allowMissingColumns=True)
    table.overwrite(code_lists.get_latest_pull_codes(codes_df))


def load_rules(warehouse: Warehouse, rules: RuleBook) -> RuleBook:
    """Write one typed table per rule file, plus the rule report (``get_rule_report_table``).

    Returns a ``RuleBook`` backed by the written tables.
    """
    checked_lines_df = materialize(rules.checked_lines)
    table_names = list(rules.layouts)
    tables = {name: warehouse.table("seed", name) for name in table_names}
    write_specs = [
        TableWriteSpec(tables[name], list(layout.columns), {"mark": rules.mark(name)})
        for name, layout in rules.layouts.items()
    ]
    overwrite_tables(
        write_specs,
        parse_typed_rules(checked_lines_df, rules.layouts),
        part_number=F.array_position(F.lit(table_names), F.col("rule_table")) - 1,
        published=F.lit(True),
    )
    get_rule_report_table(warehouse).overwrite(
        build_line_report(checked_lines_df), checksum=rules.checksum
    )
    return RuleBook(rules.read_lines, rules.layouts, lambda name: tables[name].read())


def get_stored_rules(warehouse: Warehouse, rules: RuleBook) -> RuleBook | None:
    """Return a ``RuleBook`` backed by the stored tables, or None if they or the report are stale."""
    if get_rule_report_table(warehouse).notes() != {"checksum": rules.checksum}:
        return None
    tables = {name: warehouse.table("seed", name).pinned() for name in rules.layouts}
    if any(
        table.notes().get("mark") != rules.mark(name) for name, table in tables.items()
    ):
        return None
    return RuleBook(rules.read_lines, rules.layouts, lambda name: tables[name].read())


def reuse_unchanged_rules(
    base: Warehouse, rules: RuleBook, loaded_rules: RuleBook
) -> RuleBook:
    """Return a ``RuleBook`` that reads unchanged tables from ``base``, others from ``loaded_rules``.

    Anything derived only from unchanged tables then has the same query plan in both environments.
    """

    def read_rule_table(name: str) -> DataFrame:
        table = base.table("seed", name).pinned()
        return (
            table.read()
            if table.notes().get("mark") == rules.mark(name)
            else loaded_rules[name]
        )

    return RuleBook(rules.read_lines, rules.layouts, read_rule_table)


def get_rule_report_table(warehouse: Warehouse) -> Table:
    """Return the audit table with the outcome of each line in the latest rule load."""
    return warehouse.table("audit", "rule_lines")
