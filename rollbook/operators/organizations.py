"""School organization hierarchy and network membership."""

from pyspark.sql import DataFrame

from rollbook.functions.descriptors import code_of
from rollbook.grain import SCHOOL_KEY, SCOPE_KEY
from rollbook.operators.relational import join_lookup

_DISTRICT_KEY = [*SCOPE_KEY, "lea_id"]
_STATE_KEY = [*SCOPE_KEY, "sea_id"]
_NETWORK_KEY = [*SCOPE_KEY, "network_id"]


def org_hierarchy(
    schools: DataFrame, districts: DataFrame, states: DataFrame
) -> DataFrame:
    """Join each school to its district and state agency, with nulls for a missing parent."""
    agencies = join_lookup(
        districts.select(*_DISTRICT_KEY, "lea_name", "sea_id"),
        states.select(*_STATE_KEY, "sea_name"),
        _STATE_KEY,
    )
    return join_lookup(schools, agencies, _DISTRICT_KEY).select(
        *SCHOOL_KEY, "school_name", "lea_id", "lea_name", "sea_id", "sea_name"
    )


def network_membership(
    members: DataFrame, networks: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return the members of each known network, with the types mapped from its purpose."""
    purposes = networks.select(
        *_NETWORK_KEY,
        "network_name",
        code_of("purpose_descriptor").alias("network_purpose"),
    )
    return join_lookup(
        members,
        join_lookup(purposes, rules, ["network_purpose"]),
        _NETWORK_KEY,
        "inner",
    ).select(
        *_NETWORK_KEY,
        "org_id",
        "begin_date",
        "end_date",
        "network_name",
        "network_purpose",
        "association_type",
        "network_type",
    )
