"""Classify and summarize discipline incident participants, actions and severity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.descriptors import distinct_codes
from rollbook.grain import SCHOOL_KEY, SCOPE_KEY, STUDENT_KEY
from rollbook.operators.crosswalks import apply_crosswalk
from rollbook.operators.relational import join_lookup

_INCIDENT_KEY = [*SCOPE_KEY, "incident_id"]
_STUDENT_INCIDENT_KEY = [*STUDENT_KEY, "incident_id"]

# Out-of-school suspension, in-school suspension, expulsion and minor action.
_ACTION_FLAGS = ["is_oss", "is_iss", "is_exp", "is_minor"]


def classify_participants(
    participants_df: DataFrame,
    incidents_df: DataFrame,
    non_offender_roles: Sequence[str],
) -> DataFrame:
    """Flag participants with any role outside ``non_offender_roles`` as offenders.

    ``is_offender`` is null for participants with no roles.
    """
    has_offender_role = F.exists(
        "roles", lambda role: ~role.isin(list(non_offender_roles))
    )
    incident_details_df = incidents_df.select(
        *_INCIDENT_KEY, "school_id", "incident_date"
    )
    roles_df = participants_df.withColumn("roles", distinct_codes("roles"))
    return join_lookup(roles_df, incident_details_df, _INCIDENT_KEY).select(
        *_STUDENT_INCIDENT_KEY,
        F.size("roles").alias("role_count"),
        F.when(F.size("roles") > 0, has_offender_role).alias("is_offender"),
        "school_id",
        "incident_date",
    )


def classify_actions(actions_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return one row per action and distinct discipline code, with severity and category flags."""
    exploded_df = actions_df.withColumn(
        "discipline_action", F.explode(distinct_codes("disciplines"))
    )
    mapped_df = apply_crosswalk(
        exploded_df, rules_df, {"discipline_action": "discipline_action"}
    )
    return mapped_df.fillna(False, _ACTION_FLAGS).select(
        *STUDENT_KEY,
        "action_id",
        "discipline_action",
        "school_id",
        "incident_id",
        "discipline_date",
        "is_mapped",
        "severity_order",
        *_ACTION_FLAGS,
    )


def get_most_severe(
    actions_df: DataFrame, participants_df: DataFrame, behavior_rules_df: DataFrame
) -> DataFrame:
    """Return the most severe classified action and behavior for each student and incident.

    Codes with a null severity rank last. Ties are broken by the lowest code.
    """
    action_codes_df = actions_df.where("incident_id IS NOT NULL").selectExpr(
        *_STUDENT_INCIDENT_KEY,
        "'action' AS kind",
        "discipline_action AS code",
        "severity_order",
    )
    behavior_codes_df = participants_df.select(
        *_STUDENT_INCIDENT_KEY,
        F.lit("behavior").alias("kind"),
        F.explode(distinct_codes("behaviors")).alias("code"),
    )
    severities_df = behavior_rules_df.withColumnRenamed("behavior_type", "code")
    candidates_df = action_codes_df.unionByName(
        join_lookup(behavior_codes_df, severities_df, ["code"])
    )
    sort_key = F.expr(
        "struct(severity_order IS NULL, -CAST(severity_order AS BIGINT), code)"
    )
    return (
        candidates_df.distinct()
        .groupBy(*_STUDENT_INCIDENT_KEY, "kind")
        .agg(
            F.min_by("code", sort_key).alias("code"),
            F.max("severity_order").alias("severity_order"),
            F.count("*").alias("candidate_count"),
        )
    )


def discipline_summary(actions_df: DataFrame) -> DataFrame:
    """Count classified actions, distinct incidents and actions by category per school and student."""
    return actions_df.groupBy(*SCHOOL_KEY, "student_id").agg(
        F.count("*").alias("action_count"),
        F.count_distinct("incident_id").alias("incident_count"),
        F.count_if("is_oss").alias("oss_count"),
        F.count_if("is_iss").alias("iss_count"),
        F.count_if("is_exp").alias("expulsion_count"),
        F.count_if("is_minor").alias("minor_count"),
        F.count_if(~F.col("is_mapped")).alias("unmapped_count"),
    )
