"""Parse tenant-specific code lists and use them to look up descriptor descriptions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.descriptors import code_of, extract_namespace
from rollbook.functions.payload import Field, project_payload
from rollbook.grain import RESOURCE, SCOPE_KEY
from rollbook.operators.records import RECORD_VERSION_ORDER
from rollbook.operators.relational import deduplicate_by_max, join_lookup

_CODE_KEY = [*RESOURCE, "namespace", "code_value"]
_CODE_FIELDS = (
    Field("namespace", "namespace"),
    Field("code_value", "codeValue"),
    Field("short_description", "shortDescription"),
)


def parse_codes(raw_descriptors_df: DataFrame) -> DataFrame:
    """Add the namespace, code and description parsed from each raw code list row."""
    return project_payload(raw_descriptors_df, _CODE_FIELDS)


def get_latest_pull_codes(codes_df: DataFrame) -> DataFrame:
    """Return the deduplicated codes from the latest pull of each code list.

    Each pull is a full snapshot that supersedes earlier ones. Rows with a null namespace or code
    are kept, so a pull containing only invalid rows still replaces the list.
    """
    latest_pulls_df = codes_df.groupBy(*RESOURCE).agg(
        F.max("pull_timestamp").alias("pull_timestamp")
    )
    latest_codes_df = join_lookup(
        codes_df, latest_pulls_df, [*RESOURCE, "pull_timestamp"], "left_semi"
    )
    return deduplicate_by_max(latest_codes_df, _CODE_KEY, RECORD_VERSION_ORDER).select(
        *_CODE_KEY, "short_description", *RECORD_VERSION_ORDER
    )


def filter_valid_codes(codes_df: DataFrame) -> DataFrame:
    """Keep the rows from ``get_latest_pull_codes`` that have both a namespace and a code."""
    return codes_df.dropna(subset=_CODE_KEY).select(
        *_CODE_KEY, "short_description", "pull_timestamp"
    )


def resolve_descriptor(
    df: DataFrame,
    prefix: str,
    codes_df: DataFrame,
    code_list: str,
    default_namespace: str,
) -> DataFrame:
    """Split ``<prefix>_descriptor`` into ``_namespace`` and ``_code``, and add ``_description``.

    Code list namespaces end in the descriptor type (``uri://<host>/<Type>``). Truncating them to
    the prefixes a descriptor can have turns the prefix match into an equi-join.
    """
    namespace_column = f"{prefix}_namespace"
    code_column = f"{prefix}_code"
    namespace_prefixes = F.array(
        F.regexp_extract("namespace", r"^uri://[^/#]+/", 0),
        F.when(F.col("namespace").startswith(default_namespace), default_namespace),
    )
    descriptions_df = (
        codes_df.where(F.col("name") == code_list)
        .withColumn(namespace_column, F.explode(namespace_prefixes))
        .groupBy(*SCOPE_KEY, namespace_column, F.col("code_value").alias(code_column))
        .agg(F.max("short_description").alias(f"{prefix}_description"))
    )
    descriptor = f"{prefix}_descriptor"
    parsed_df = df.withColumns(
        {
            namespace_column: extract_namespace(descriptor, default_namespace),
            code_column: code_of(descriptor),
        }
    )
    return join_lookup(
        parsed_df, descriptions_df, [*SCOPE_KEY, namespace_column, code_column]
    )
