"""Retention for log and audit tables. Not for raw tables, where old rows can still be current."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.sources.table import Table

RETENTION_DAYS = 90


def purge_expired(
    table: Table,
    as_of: datetime,
    retention_days: int = RETENTION_DAYS,
    dry_run: bool = False,
    timestamp_col: str = "started_at",
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Delete rows older than ``retention_days`` at ``as_of`` and count them as ``expired_rows``.

    Rows with a null timestamp are retained. A dry run only counts. Retained rows are published as a
    new version, so an interrupted purge leaves the table unchanged.
    """
    df = table.read()
    is_expired = F.coalesce(
        F.col(timestamp_col) < F.lit(as_of - timedelta(days=retention_days)),
        F.lit(False),
    )
    if not dry_run and not df.where(is_expired).isEmpty():
        table.overwrite(df.where(~is_expired), **table.notes())
    return df.groupBy(*group_cols).agg(F.count_if(is_expired).alias("expired_rows"))
