"""Key columns shared across tables.

Source IDs are unique only within a *scope* (one tenant in one school year), so almost every join
key and grouping key includes the scope.
"""

from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCOPE_KEY = ["tenant_code", "api_year"]
RESOURCE = [*SCOPE_KEY, "name"]
RECORD_KEY = [*RESOURCE, "record_id"]
FEED_KEY = [*RESOURCE, "is_delete"]
STUDENT_KEY = [*SCOPE_KEY, "student_id"]
STAFF_KEY = [*SCOPE_KEY, "staff_id"]
SCHOOL_KEY = [*SCOPE_KEY, "school_id"]
SECTION_KEY = [*SCOPE_KEY, "section_id"]
STUDENT_SCHOOL_KEY = [*STUDENT_KEY, "school_id"]
STUDENT_SECTION_KEY = [*STUDENT_KEY, "section_id"]

# Student IDs are stable across school years within a tenant.
CROSS_YEAR_STUDENT_KEY = ["tenant_code", "student_id"]


class Scope(NamedTuple):
    """A tenant and a school year, identified by the calendar year in which it ends."""

    tenant_code: str
    api_year: int


def collect_scopes(df: DataFrame) -> list[Scope]:
    """Collect the distinct scopes in ``df`` as a sorted list, one entry per tenant and year."""
    return sorted(Scope(*row) for row in df.select(*SCOPE_KEY).distinct().collect())


def in_scopes(scopes: Iterable[Scope]) -> Column:
    """Build a predicate for the given scopes that Spark can push down to Parquet."""
    tenants_by_year = defaultdict(list)
    for tenant_code, api_year in scopes:
        tenants_by_year[api_year].append(tenant_code)
    condition = F.lit(False)
    for api_year, tenants in tenants_by_year.items():
        condition |= (F.col("api_year") == api_year) & F.col("tenant_code").isin(
            tenants
        )
    return condition
