"""Student contacts and households.

Older sources use the parents resource and newer ones use contacts. Contacts take precedence.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.descriptors import code_of
from rollbook.grain import SCOPE_KEY, STUDENT_KEY
from rollbook.operators.crosswalks import ListPivot, PivotColumns
from rollbook.operators.graphs import add_components
from rollbook.operators.records import RECORD_VERSION_ORDER
from rollbook.operators.relational import deduplicate_by_max, join_lookup
from rollbook.runtime import materialize

ADULT_KEY = [*SCOPE_KEY, "contact_id"]
_LINK_KEY = [*STUDENT_KEY, "contact_id"]


def merge_adults(contacts_df: DataFrame, parents_df: DataFrame) -> DataFrame:
    """Merge keyed contact and parent records into one row per adult."""
    return _merge_preferring_contacts(contacts_df, parents_df, ADULT_KEY)


def merge_links(contact_links_df: DataFrame, parent_links_df: DataFrame) -> DataFrame:
    """Merge keyed contact and parent links into one row per student and adult."""
    return _merge_preferring_contacts(
        contact_links_df, parent_links_df, _LINK_KEY
    ).select(
        *_LINK_KEY,
        F.expr("IF(is_contact, 'contacts', 'parents') AS source"),
        code_of("relation_descriptor").alias("relation"),
        "is_primary",
        "lives_with",
    )


def _merge_preferring_contacts(
    contacts_df: DataFrame, parents_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    combined_df = contacts_df.withColumn("is_contact", F.lit(True)).unionByName(
        parents_df.withColumn("is_contact", F.lit(False)), allowMissingColumns=True
    )
    return deduplicate_by_max(combined_df, keys, ["is_contact", *RECORD_VERSION_ORDER])


def add_contact_names(links_df: DataFrame, adults_df: DataFrame) -> DataFrame:
    """Add the adult's name to each link, keeping links with no matching adult."""
    names_df = adults_df.select(*ADULT_KEY, "first_name", "last_name")
    return join_lookup(links_df, names_df, ADULT_KEY).select(
        *links_df.columns, "first_name", "last_name"
    )


def email_pivot(rules_df: DataFrame, columns: PivotColumns = None) -> ListPivot:
    """Build a pivot with one ``<type>_email`` column per normalized email type."""
    return ListPivot(
        elements="emails",
        key=lambda entry: [code_of(entry["type_descriptor"])],
        value=lambda entry: entry["address"],
        rules=rules_df,
        rule_key=["original_email_type"],
        target=F.expr("normalized_email_type || '_email'"),
        target_type=F.lit("string"),
        columns=columns,
    )


def phone_pivot(rules_df: DataFrame, columns: PivotColumns = None) -> ListPivot:
    """Build a pivot with one ``<type>_phone`` column per normalized phone number type."""
    return ListPivot(
        elements="phones",
        key=lambda entry: [code_of(entry["type_descriptor"])],
        value=lambda entry: entry["number"],
        rules=rules_df,
        rule_key=["original_phone_number_type"],
        target=F.expr("normalized_phone_number_type || '_phone'"),
        target_type=F.lit("string"),
        columns=columns,
    )


def assign_households(links_df: DataFrame) -> DataFrame:
    """Group students into households: the connected components of the lives-with links.

    The household ID is the lowest student ID in the component. A student who lives with none of
    the listed adults forms a single-student household.
    """
    links_df = materialize(
        links_df.select(
            *STUDENT_KEY,
            F.when(F.col("lives_with"), F.col("contact_id")).alias("adult"),
        )
    )
    adult_key = F.when(F.isnotnull("adult"), F.to_json(F.struct(*SCOPE_KEY, "adult")))
    components_df = add_components(links_df, STUDENT_KEY, [adult_key])
    households_df = components_df.groupBy("component").agg(
        F.min("student_id").alias("household_id"),
        F.count_distinct("student_id").alias("household_students"),
        F.count_distinct("adult").alias("household_adults"),
    )
    students_df = components_df.select(*STUDENT_KEY, "component").distinct()
    return join_lookup(students_df, households_df, ["component"]).drop("component")
