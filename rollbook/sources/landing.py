"""Parse landing file paths, and split and validate the files' JSON Lines content.

Relative to the inbox directory, files are stored at
``landing/<tenant>/<year>/<yyyyMMddTHHmmss>/<endpoint>/<digits>.jsonl``. The timestamp is the pull
time in UTC, and ``<endpoint>_deletes`` directories contain tombstones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.dates import utc_date
from rollbook.functions.naming import REJECTS_TABLE, is_descriptor_list, target_table
from rollbook.functions.payload import is_json_object, with_parsed_json
from rollbook.operators.relational import join_lookup

_LANDING_PATH_PATTERN = (
    r"^landing/[^/]+/[0-9]{4}/(?!0000)[0-9]{8}T[0-9]{6}/[^/]+/[0-9]+\.jsonl\z"
)


def route_files(files_df: DataFrame, endpoints_df: DataFrame) -> DataFrame:
    """Add the metadata parsed from ``filename``, the ``target_table`` and a reject ``reason``."""
    segments = F.when(
        F.col("filename").rlike(_LANDING_PATH_PATTERN), F.split("filename", "/")
    )
    iso_time = F.regexp_replace(
        segments[3], "(....)(..)(..)T(..)(..)(..)", "$1-$2-$3T$4:$5:$6Z"
    )
    parsed_df = files_df.withColumns(
        {
            "tenant_code": segments[1],
            "api_year": segments[2].cast("int"),
            "pull_timestamp": iso_time.try_cast("timestamp"),
            "name": F.regexp_replace(segments[4], r"_deletes\z", ""),
            "is_delete": segments[4].endswith("_deletes"),
        }
    )
    catalog_df = endpoints_df.selectExpr(
        "name", "enabled", "fetch_deletes", "true AS is_known"
    )
    accepts_deletes = F.col("fetch_deletes") & ~is_descriptor_list()
    reason = (
        F.when(F.isnull("pull_timestamp"), "bad_path")
        .when(F.isnull("is_known"), "unknown_endpoint")
        .when(F.col("enabled") & (~F.col("is_delete") | accepts_deletes), None)
        .otherwise("disabled")
    )
    routed_df = join_lookup(parsed_df, catalog_df, ["name"]).withColumns(
        {
            "pull_date": utc_date("pull_timestamp"),
            "target_table": target_table(),
            "reason": reason,
        }
    )
    return routed_df.drop("enabled", "fetch_deletes", "is_known")


def explode_lines(files_df: DataFrame) -> DataFrame:
    """Explode each ``body`` into one row per line, with its text in ``v`` and ``file_row_number``.

    A body is either a whole file or a chunk offset by ``lines_before``. Blank lines are dropped but
    still count toward row numbers. A rejected file (non-null ``reason``) is not split and yields a
    single row numbered 0.
    """
    offset = "lines_before" if "lines_before" in files_df.columns else "0L"
    lines_sql = r"posexplode(IF(reason IS NULL, split(body, r'\r?\n'), array(NULL))) AS (index, v)"
    return (
        files_df.selectExpr("*", lines_sql)
        .withColumn(
            "file_row_number", F.expr(f"IF(reason IS NULL, {offset} + index + 1, 0)")
        )
        .drop("body", "index", "lines_before")
        .where(r"v IS NULL OR v RLIKE r'[^ \t]'")
    )


def validate_json_lines(lines_df: DataFrame) -> DataFrame:
    """Reject lines that are not a single JSON object, and route all rejected rows to quarantine."""
    reason = F.coalesce("reason", F.when(~is_json_object(), "bad_json"))
    validated_df = (
        with_parsed_json(lines_df).withColumn("reason", reason).drop("parsed")
    )
    destination = F.when(F.isnull("reason"), F.col("target_table")).otherwise(
        REJECTS_TABLE
    )
    return validated_df.withColumn("target_table", destination)
