"""Row-level filters for a deployment's enabled domains and a principal's tenant grants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.relational import join_lookup
from rollbook.settings import FeatureFlags


def tag_domains(df: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Add the ``domain`` and ``program_family`` of each row's endpoint; null if it is unknown."""
    return join_lookup(
        df, endpoints.select("name", "domain", "program_family"), ["name"]
    )


def is_enabled(flags: FeatureFlags) -> Column:
    """Return whether a row's domain and program family are enabled. Null tags count as enabled."""
    domain_disabled = F.col("domain").isin(list(flags.disabled_domains))
    family_disabled = F.col("program_family").isin(
        list(flags.disabled_program_families)
    )
    return ~F.coalesce(domain_disabled | family_disabled, F.lit(False))


def filter_granted_tenants(
    df: DataFrame, grants: DataFrame, principal: str, bypass: bool = False
) -> DataFrame:
    """Keep the rows of the tenants granted to ``principal``; ``bypass`` is for audit tables.

    Grants come from a small hand-edited file, so they are collected into a filter that is pushed
    down to the scan. This is not a security boundary: it does not restrict anyone who can read the
    underlying files.
    """
    if bypass:
        return df
    granted_tenants = grants.where(F.col("principal") == principal).select(
        "tenant_code"
    )
    return df.where(
        F.col("tenant_code").isin([tenant for (tenant,) in granted_tenants.collect()])
    )
