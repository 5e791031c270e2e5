"""School-year arithmetic and date ranges. Ranges are inclusive; a null end means open-ended."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class SchoolYear:
    """Reference dates of a school year, as (month, day). ``api_year`` is the year it ends in."""

    start_month: int = 7
    count_day: tuple[int, int] = (10, 1)
    check_day: tuple[int, int] = (3, 1)

    def count_date(self) -> Column:
        """Return the enrollment count date for the row's school year."""
        return self._date(*self.count_day)

    def check_date(self) -> Column:
        """Return the date in the row's school year on which active membership is evaluated."""
        return self._date(*self.check_day)

    def overlaps(self, begin_col: str, end_col: str) -> Column:
        """Return whether the date range overlaps the row's school year."""
        year_start = self._date(self.start_month, 1)
        begins_by_year_end = F.col(begin_col) < F.add_months(year_start, 12)
        return begins_by_year_end & (F.isnull(end_col) | (F.col(end_col) >= year_start))

    def first_year_checked_from(self, date_col: str) -> Column:
        """Return the first ``api_year`` whose check date is on or after ``date_col``."""
        month, day = self.check_day
        is_after_check = F.col(date_col) > F.make_date(
            F.year(date_col), F.lit(month), F.lit(day)
        )
        return (
            F.year(date_col)
            + is_after_check.cast("int")
            + self._years_before_end(month)
        )

    def _date(self, month: int, day: int) -> Column:
        return F.expr(
            f"make_date(api_year - {self._years_before_end(month)}, {month:d}, {day:d})"
        )

    def _years_before_end(self, month: int) -> int:
        return int(1 < self.start_month <= month)


def range_contains(begin_col: str, end_col: str, date: Column) -> Column:
    """Return whether ``date`` is in the range. Never true if the begin date is null."""
    return (date >= F.col(begin_col)) & (date <= F.coalesce(end_col, date))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(_utc_day_number(timestamp).cast("int"))


def utc_midnight(timestamp: Column | str) -> Column:
    """Truncate a timestamp to midnight UTC, regardless of the session time zone."""
    return F.timestamp_seconds(_utc_day_number(timestamp) * _SECONDS_PER_DAY)


def _utc_day_number(timestamp: Column | str) -> Column:
    return F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY)
