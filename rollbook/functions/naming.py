"""Map API endpoints to raw table names."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DELETES_TABLE = "_deletes"
DESCRIPTORS_TABLE = "_descriptors"
REJECTS_TABLE = "_rejects"

# Matches camelCase word boundaries, treating consecutive capitals as one word.
_WORD_BOUNDARY = r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])"


def to_table_name(endpoint: str) -> str:
    """Convert a camelCase endpoint name to a snake_case table name.

    For example, ``studentCTEProgramAssociations`` becomes ``student_cte_program_associations``.
    """
    return re.sub(_WORD_BOUNDARY, "_", endpoint).lower()


def is_descriptor_list() -> Column:
    """Return whether the row's endpoint ``name`` serves a code list rather than records."""
    return F.col("name").contains("Descriptor")


def target_table() -> Column:
    """Return the row's target raw table, based on its endpoint ``name`` and ``is_delete``."""
    return (
        F.when(F.col("is_delete"), DELETES_TABLE)
        .when(is_descriptor_list(), DESCRIPTORS_TABLE)
        .otherwise(F.lower(F.regexp_replace("name", _WORD_BOUNDARY, "_")))
    )
