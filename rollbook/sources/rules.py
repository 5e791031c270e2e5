"""Rule tables: hand-edited CSV crosswalks from source codes to names, flags and numbers.

A typo must not fail a build or cause join fan-out, so every line is validated against its table's
declared layout and deduplicated to the first valid line per key.
"""

import json
import logging
import operator
from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cache, cached_property, reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from rollbook.functions.values import safe_cast_sql
from rollbook.sources.location import Location

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RuleLayout:
    """The schema of a rule file: ``keys`` columns first, then ``values`` columns with their types.

    Key columns are strings unless ``values`` specifies a type for them.
    """

    keys: tuple[str, ...]
    values: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> dict[str, str]:
        return {**dict.fromkeys(self.keys, "string"), **self.values}


def _make_layout(*keys: str, **values: str) -> RuleLayout:
    return RuleLayout(keys, values)


_ID_TYPES_LAYOUT = _make_layout("id_system", id_name="string")
_CHARACTERISTICS_LAYOUT = _make_layout(
    "characteristic_descriptor", indicator_name="string"
)
_ASSESSMENT_KEY = ("assessment_identifier", "namespace")

RULE_LAYOUTS = {
    "attendance_events": _make_layout(
        "namespace",
        "attendance_event_descriptor",
        is_absent="decimal",
        attendance_excusal_status="string",
    ),
    "calendar_events": _make_layout(
        "namespace", "calendar_event_descriptor", is_school_day="boolean"
    ),
    "grade_levels": _make_layout("grade_level", grade_level_integer="int"),
    "student_characteristics": _CHARACTERISTICS_LAYOUT,
    "course_level_characteristics": _CHARACTERISTICS_LAYOUT,
    "discipline_actions": _make_layout(
        "discipline_action",
        severity_order="int",
        is_oss="boolean",
        is_iss="boolean",
        is_exp="boolean",
        is_minor="boolean",
    ),
    "discipline_behaviors": _make_layout("behavior_type", severity_order="int"),
    "id_types_student": _ID_TYPES_LAYOUT,
    "id_types_staff": _ID_TYPES_LAYOUT,
    "id_types_ed_org": _ID_TYPES_LAYOUT,
    "id_types_course": _ID_TYPES_LAYOUT,
    "network_association_types": _make_layout(
        "network_purpose", association_type="string", network_type="string"
    ),
    "parent_email_types": _make_layout(
        "original_email_type", normalized_email_type="string"
    ),
    "parent_phone_number_types": _make_layout(
        "original_phone_number_type", normalized_phone_number_type="string"
    ),
    "student_indicators": _make_layout(
        "original_indicator_name", dim_stu_name="string", type="string"
    ),
    "student_programs": _make_layout(
        "program_name",
        indicator_name="string",
        is_active="boolean",
        is_annual="boolean",
        is_ever="boolean",
    ),
    "subgroup_category_display_names": _make_layout(
        "subgroup_category", subgroup_category_display_name="string"
    ),
    "subgroup_value_display_names": _make_layout(
        "subgroup_category", "subgroup_value", subgroup_value_display_name="string"
    ),
    "assessment_scores": _make_layout(
        *_ASSESSMENT_KEY, "original_score_name", normalized_score_name="string"
    ),
    "objective_assessment_scores": _make_layout(
        *_ASSESSMENT_KEY,
        "objective_assessment_identification_code",
        "original_score_name",
        normalized_score_name="string",
    ),
    "student_assessment_subject": _make_layout(
        *_ASSESSMENT_KEY, "score_name", "score_result", academic_subject="string"
    ),
    "tenant_grants": _make_layout("principal", "tenant_code"),
    "retired_codes": _make_layout("code"),
}

# Optional files that override the letter grade scale and attendance bands from the settings.
SCALE_LAYOUTS = {
    "letter_grades": _make_layout(
        "letter_grade",
        unweighted_gpa_points="double",
        exclude_from_gpa="boolean",
        is_dorf="boolean",
        grade_sort_index="int",
    ),
    "absentee_categories": _make_layout(
        "metric_name",
        "threshold_lower",
        threshold_lower="double",
        threshold_upper="double",
        level_numeric="int",
        level_label="string",
        level_color="string",
    ),
}

# Matches one CSV cell and its trailing comma: quoted (with "" as an escaped quote) or unquoted.
_CSV_CELL_PATTERN = r'("(?:[^"]++|"")*+"|(?!")[^,]*+),'


def read_rule_files(directory: Location) -> DataFrame:
    """Recursively read a directory's ``<rule_table>.csv`` files as numbered lines."""
    files_df = directory.spark.read.text(
        directory.literal,
        wholetext=True,
        pathGlobFilter="*.csv",
        recursiveFileLookup=True,
    )
    lines = F.split(F.regexp_replace("value", r"\r?\n\z", ""), r"\r?\n")
    return files_df.select(
        F.regexp_replace("_metadata.file_name", r"\.csv\z", "").alias("rule_table"),
        F.posexplode(lines).alias("index", "line"),
    ).selectExpr("rule_table", "index + 1 AS line_number", "line")


class RuleBook:
    """A collection of typed rule tables, looked up by name.

    ``read_lines`` returns rows of ``rule_table``, ``line_number`` and ``line``. It is called
    lazily, so jobs that apply no rules need no rule files. If ``read_stored`` is provided, tables
    are read through it instead.
    """

    def __init__(
        self,
        read_lines: Callable[[], DataFrame],
        layouts: Mapping[str, RuleLayout] = RULE_LAYOUTS,
        read_stored: Callable[[str], DataFrame] | None = None,
    ) -> None:
        self.read_lines = cache(read_lines)
        self.layouts = layouts
        self._table = cache(read_stored or self._typed)

    def __getitem__(self, name: str) -> DataFrame:
        return self._table(name)

    def listed(self, name: str) -> list[Row]:
        """Collect the rows of an optional rule table, or return an empty list if it has no layout."""
        return self[name].collect() if name in self.layouts else []

    def with_files(self, directory: Location) -> "RuleBook":
        """Return a new rule book in which a directory's CSV files override same-named tables."""
        layouts = {**self.layouts, **SCALE_LAYOUTS}
        for name in directory.names():
            if name.endswith(".csv") and name.removesuffix(".csv") not in layouts:
                _log.warning(
                    "%s is not a known rule file, and is ignored",
                    (directory / name).uri,
                )

        def read_lines() -> DataFrame:
            overrides_df = read_rule_files(directory)
            return overrides_df.unionByName(
                self.read_lines().join(overrides_df, "rule_table", "left_anti")
            )

        return RuleBook(read_lines, layouts)

    @cached_property
    def checked_lines(self) -> DataFrame:
        return validate_rule_lines(self.read_lines(), self.layouts)

    @cached_property
    def checksum(self) -> int | None:
        """A checksum of all rule lines, or None if there are none."""
        hashes = [row.xor for row in self._hashes.values()]
        return reduce(operator.xor, hashes) if hashes else None

    def mark(self, name: str) -> str:
        """Return a fingerprint that changes whenever the table's lines or layout change."""
        hash_sum = self._hashes[name].total if name in self._hashes else None
        return f"{hash_sum} {self.layouts[name]}"

    @cached_property
    def _hashes(self) -> dict[str, Row]:
        line_hash = F.xxhash64("rule_table", "line_number", "line")
        hash_aggs = (
            F.bit_xor(line_hash).alias("xor"),
            F.sum(line_hash.cast("decimal(38, 0)")).alias("total"),
        )
        hashes_df = self.read_lines().groupBy("rule_table").agg(*hash_aggs)
        return {row.rule_table: row for row in hashes_df.collect()}

    def _typed(self, name: str) -> DataFrame:
        typed_df = parse_typed_rules(self.checked_lines, {name: self.layouts[name]})
        return typed_df.drop("rule_table")


def validate_rule_lines(
    lines_df: DataFrame, layouts: Mapping[str, RuleLayout]
) -> DataFrame:
    """Parse each non-header line into ``cells`` and ``key`` arrays, and assign it a ``status``.

    The status is the first applicable of ``blank``, ``bad_shape``, ``bad_value``, ``no_key`` and
    ``duplicate_key``, or ``loaded`` if none applies. Files without a layout are ignored.
    """
    schemas = {
        name: {"keys": len(layout.keys), "types": list(layout.columns.values())}
        for name, layout in layouts.items()
    }
    table_schema = F.from_json(
        F.lit(json.dumps(schemas)),
        "map<string, struct<keys: int, types: array<string>>>",
    )[F.col("rule_table")]
    parsed_df = (
        lines_df.withColumns({"shape": table_schema, "cells": _parse_cells()})
        .where("line_number > 1 AND shape IS NOT NULL")
        .withColumns(
            {
                "key": F.expr("slice(cells, 1, shape.keys)"),
                "fault": _rejection_reason(layouts),
            }
        )
    )
    key_window = Window.partitionBy("rule_table", "key", "fault").orderBy("line_number")
    dedup_status = F.when(F.row_number().over(key_window) == 1, "loaded").otherwise(
        "duplicate_key"
    )
    return parsed_df.select(
        "rule_table",
        "line_number",
        "cells",
        "key",
        F.coalesce("fault", dedup_status).alias("status"),
    )


def parse_typed_rules(
    validated_df: DataFrame, layouts: Mapping[str, RuleLayout]
) -> DataFrame:
    """Cast ``loaded`` lines to typed rows with ``rule_table`` and the columns of all ``layouts``."""
    cases_by_column = defaultdict(list)
    for name, layout in layouts.items():
        for index, (column, value_type) in enumerate(layout.columns.items()):
            cast_sql = safe_cast_sql(f"get(cells, {index})", value_type)
            cases_by_column[column].append(f"WHEN '{name}' THEN {cast_sql}")
    columns = (
        f"CASE rule_table {' '.join(cases)} END AS `{c}`"
        for c, cases in cases_by_column.items()
    )
    loaded_df = validated_df.where(
        F.col("rule_table").isin(*layouts) & (F.col("status") == "loaded")
    )
    return loaded_df.selectExpr("rule_table", *columns)


def build_line_report(validated_df: DataFrame) -> DataFrame:
    """Report each line's status, plus the key and null cell count for well-formed lines."""
    is_well_formed = "status IN ('loaded', 'duplicate_key')"
    return validated_df.selectExpr(
        "rule_table",
        "line_number",
        "status",
        f"IF({is_well_formed}, array_join(key, '|'), NULL) AS rule_key",
        f"IF({is_well_formed}, size(cells) - size(array_compact(cells)), NULL) AS null_cells",
    )


def _parse_cells() -> Column:
    raw_cells = f"regexp_extract_all(concat(line, ','), r'{_CSV_CELL_PATTERN}', 1)"
    unescaped = """replace(substr(cell, 2, length(cell) - 2), '""', '"')"""
    unquoted = f"""transform({raw_cells}, cell -> IF(startswith(cell, '"'), {unescaped}, cell))"""
    return F.expr(
        f"transform({unquoted}, cell -> IF(cell IN ('', 'null'), NULL, cell))"
    )


def _rejection_reason(layouts: Mapping[str, RuleLayout]) -> Column:
    value_types = sorted(
        {dtype for layout in layouts.values() for dtype in layout.columns.values()}
    )
    cast_failure_cases = " ".join(
        f"WHEN '{dtype}' THEN {safe_cast_sql('cell', dtype)} IS NULL"
        for dtype in value_types
    )
    is_invalid = f"cell IS NOT NULL AND CASE kind {cast_failure_cases} END"
    invalid_flags = f"zip_with(cells, shape.types, (cell, kind) -> {is_invalid})"
    return F.expr(rf"""CASE
            WHEN trim(line) = '' THEN 'blank'
            WHEN concat(line, ',') NOT RLIKE r'^(?:{_CSV_CELL_PATTERN})++\z' THEN 'bad_shape'
            WHEN size(cells) != size(shape.types) THEN 'bad_shape'
            WHEN array_contains({invalid_flags}, true) THEN 'bad_value'
            WHEN size(array_compact(slice(cells, 1, shape.keys))) < shape.keys THEN 'no_key'
        END""")
