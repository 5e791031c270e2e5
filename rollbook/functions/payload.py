"""Extract typed columns from the JSON payload in the raw column ``v``.

Each document is parsed once into a variant. Missing, null or mistyped fields become null, or an
empty array for list fields, so a malformed document never fails a job.
"""

import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.values import VALUE_TYPES, safe_cast_sql

# Spark's parser stops after the first JSON value and ignores trailing content. To detect this,
# wrap the document in an array followed by a sentinel, which is the second element only if there
# is no trailing content. The sentinel key is random per run, so a document cannot spoof it. The
# parser itself rejects objects with duplicate keys.
_SENTINEL_KEY = f"end_{uuid.uuid4().hex[:12]}"
_WRAPPED_JSON_SQL = f"""try_parse_json(concat('[', v, ',{{"{_SENTINEL_KEY}":0}}]'))"""
_SENTINEL_PATH = f"$[1].{_SENTINEL_KEY}"
_DOCUMENT_PATH = "$[0]"


@dataclass(frozen=True)
class Field:
    """Specification of a column to extract from a JSON document.

    ``type`` is a key of ``VALUE_TYPES``, or ``"list"``. A list contains structs with the given
    ``fields`` and their ``list_position``, or strings if ``fields`` is empty. ``fallbacks`` are
    alternative paths tried in order when ``path`` yields null, to support sources on other
    versions of the data model.
    """

    name: str
    path: str
    type: str = "string"
    fields: tuple["Field", ...] = ()
    fallbacks: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.type != "list" and self.type not in VALUE_TYPES:
            raise ValueError(f"field {self.name!r} has the unknown type {self.type!r}")

    @property
    def shape(self) -> tuple:
        """The type signature of the column, including nested field names and types."""
        return self.type, [(field.name, field.shape) for field in self.fields]


RECORD_ID = Field("record_id", "id")


def project_payload(raw_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add one typed column per field, extracted from the JSON document in ``v``."""
    return with_parsed_json(raw_df).selectExpr(
        "* EXCEPT (parsed)", *map(_column_sql, fields)
    )


def project_payload_by_resource(
    raw_df: DataFrame, fields_by_resource: Mapping[str, Sequence[Field]]
) -> DataFrame:
    """Like ``project_payload``, but choose fields by each row's resource ``name``.

    Columns that are not defined for a row's resource are null.
    """
    cases_by_column = defaultdict(lambda: defaultdict(list))
    for name, resource_fields in fields_by_resource.items():
        for field in resource_fields:
            cases_by_column[field.name][_field_sql(field)].append(name)

    def build_case_sql(cases: Mapping[str, list[str]]) -> str:
        when_clauses = (
            f"WHEN {name_filter_sql(names)} THEN {sql}" for sql, names in cases.items()
        )
        return f"CASE {' '.join(when_clauses)} END"

    columns = (
        f"{build_case_sql(cases)} AS `{name}`"
        for name, cases in cases_by_column.items()
    )
    return with_parsed_json(raw_df).selectExpr("* EXCEPT (parsed)", *columns)


def name_filter_sql(names: Iterable[str]) -> str:
    """Build a SQL predicate that checks whether ``name`` is in ``names``."""
    escaped = (name.replace("\\", "\\\\").replace("'", "\\'") for name in names)
    return "name IN ('" + "', '".join(escaped) + "')"


def project_records(raw_df: DataFrame, fields: Sequence[Field] = ()) -> DataFrame:
    """Like ``project_payload``, but also add ``record_id`` and drop rows where it is null."""
    record_id_sql = f"explode(array({_field_sql(RECORD_ID)})) AS record_id"
    typed_df = with_parsed_json(raw_df).selectExpr(
        "* EXCEPT (parsed)", record_id_sql, *map(_column_sql, fields)
    )
    return typed_df.where("record_id IS NOT NULL")


def with_parsed_json(raw_df: DataFrame) -> DataFrame:
    """Add the ``parsed`` variant column used by ``document`` and ``is_json_object``."""
    # The single-element explode blocks predicate pushdown, which would reparse the JSON per filter.
    return raw_df.selectExpr(
        "*", f"explode(array({_WRAPPED_JSON_SQL})) AS framed"
    ).selectExpr(
        "* EXCEPT (framed)",
        f"IF(try_variant_get(framed, '{_SENTINEL_PATH}') IS NULL, NULL, framed) AS parsed",
    )


def document() -> Column:
    """Return the whole document as a variant. Requires ``with_parsed_json``."""
    return F.expr(f"try_variant_get(parsed, '{_DOCUMENT_PATH}')")


def is_json_object() -> Column:
    """Return whether ``v`` is exactly one JSON object. Requires ``with_parsed_json``."""
    return F.expr(r"parsed IS NOT NULL AND v RLIKE r'^\s*\{'")


def _column_sql(field: Field) -> str:
    return f"{_field_sql(field)} AS `{field.name}`"


def _field_sql(
    field: Field, variant: str = "parsed", root: str = _DOCUMENT_PATH
) -> str:
    """Build SQL that extracts ``field`` from the object at path ``root`` in ``variant``."""
    paths = [f"{root}.{path}" for path in (field.path, *field.fallbacks)]
    if field.type == "list":
        exprs = [*(_list_sql(variant, path, field.fields) for path in paths), "array()"]
    else:
        exprs = [_value_sql(variant, path, field.type) for path in paths]
    return exprs[0] if len(exprs) == 1 else f"coalesce({', '.join(exprs)})"


def _value_sql(variant: str, path: str, value_type: str) -> str:
    if value_type not in ("string", "boolean"):
        return safe_cast_sql(
            f"try_variant_get({variant}, '{path}', 'string')", value_type
        )
    actual_type = f"schema_of_variant(try_variant_get({variant}, '{path}'))"
    value = f"try_variant_get({variant}, '{path}', '{value_type}')"
    return f"IF({actual_type} = '{value_type.upper()}', {value}, NULL)"


def _list_sql(variant: str, path: str, fields: Sequence[Field]) -> str:
    item = f"{variant}_item"
    index = f"{variant}_index"
    if fields:
        members = ", ".join(
            f"'{field.name}', {_field_sql(field, item, '$')}" for field in fields
        )
        struct = f"named_struct('list_position', {index} + 1, {members})"
        element = f"IF(is_variant_null({item}), NULL, {struct})"
    else:
        element = _value_sql(item, "$", "string")
    items = f"try_variant_get({variant}, '{path}', 'array<variant>')"
    return f"array_compact(transform({items}, ({item}, {index}) -> {element}))"
