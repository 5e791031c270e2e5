"""Strict casts from strings to typed values.

Spark's built-in casts are lenient: they accept ``" 5"`` as a number, ``"2024"`` as a date and
``"y"`` as true. Such values indicate errors in the source data, so these casts return null.
"""

_INTEGER_PATTERN = r"[+-]?[0-9]+"

# Type name -> (SQL type, regex that the entire string must match).
VALUE_TYPES = {
    "string": ("STRING", None),
    "int": ("INT", _INTEGER_PATTERN),
    "bigint": ("BIGINT", _INTEGER_PATTERN),
    "decimal": ("DECIMAL(18, 2)", _INTEGER_PATTERN + r"(\.[0-9]{1,2}0*)?"),
    "double": ("DOUBLE", _INTEGER_PATTERN + r"(\.[0-9]+)?"),
    "date": ("DATE", r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"),
    "boolean": ("BOOLEAN", r"(?i:true|false)"),
}


def safe_cast_sql(expr: str, value_type: str) -> str:
    """Build SQL that casts ``expr`` to one of ``VALUE_TYPES``, yielding null if it is invalid."""
    sql_type, pattern = VALUE_TYPES[value_type]
    if pattern is None:
        return expr
    return rf"try_cast(regexp_extract({expr}, r'^{pattern}\z', 0) AS {sql_type})"
