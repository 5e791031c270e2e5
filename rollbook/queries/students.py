"""Student queries: demographics, identifiers, programs, subgroups and duplicate detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.grain import SCOPE_KEY, STUDENT_KEY
from rollbook.operators import crosswalks, identity, programs, students, subgroups
from rollbook.operators.relational import union_all
from rollbook.plans.models import open_models
from rollbook.settings import DEFAULTS, MembershipRule, Settings

# Membership based on individual education plan (IEP) dates, excluding speech-only services.
IEP_MEMBERSHIP = MembershipRule("iep_begin_date", "iep_end_date", ("Speech Only",))


def race_ethnicity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each student's races and ethnicity as a single reporting group."""
    profiles = open_models(spark, data_dir, settings).profiles
    return profiles.select(*STUDENT_KEY, "race_count", "race_ethnicity")


def characteristic_flags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot student characteristics, such as foster care or homelessness, into flag columns."""
    models = open_models(spark, data_dir, settings)
    pivot = crosswalks.characteristic_pivot(
        *models.pivot_rules("student_characteristics")
    )
    return crosswalks.pivot_lists(models.profiles, STUDENT_KEY, pivot)


def student_indicators(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot each student's free-form indicators into renamed, typed columns."""
    models = open_models(spark, data_dir, settings)
    pivot = students.build_indicator_pivot(*models.pivot_rules("student_indicators"))
    return crosswalks.pivot_lists(models.profiles, STUDENT_KEY, pivot)


def pivot_identifiers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return students, staff, schools and courses with one column per identifier system."""
    models = open_models(spark, data_dir, settings)
    entities = {
        "student": (models.profiles, "student_id", "id_types_student"),
        "staff": (models.staged("staffs"), "staff_id", "id_types_staff"),
        "school": (models.staged("schools"), "school_id", "id_types_ed_org"),
        "course": (models.staged("courses"), "course_code", "id_types_course"),
    }
    pivots = {
        entity: crosswalks.identifier_pivot(*models.pivot_rules(rule_table))
        for entity, (_, _, rule_table) in entities.items()
    }
    columns = list(
        {name: None for pivot in pivots.values() for name in pivot.output_columns}
    )
    return union_all(
        crosswalks.pivot_lists(
            df, [*SCOPE_KEY, id_column], pivots[entity].with_columns(columns)
        )
        .withColumns(
            {"entity": F.lit(entity), "entity_id": F.col(id_column).cast("string")}
        )
        .select(*SCOPE_KEY, "entity", "entity_id", *columns)
        for entity, (df, id_column, _) in entities.items()
    )


def program_flags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag each student's participation in each configured program: now, this year and ever."""
    models = open_models(spark, data_dir, settings)
    return programs.program_flags(
        models.staged("students"),
        models.staged("studentProgramAssociations"),
        models.rules["student_programs"],
        settings.school_year,
    )


def special_ed_status(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    iep: MembershipRule = IEP_MEMBERSHIP,
) -> DataFrame:
    """Flag special education membership under both the deployment's rule and the IEP rule."""
    models = open_models(spark, data_dir, settings)
    return programs.add_membership_flags(
        models.staged("students").select(*STUDENT_KEY),
        models.staged("studentSpecialEducationProgramAssociations"),
        {"is": settings.special_ed, "is_iep": iep},
        settings.school_year,
    )


def union_programs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Union the participation records of all enabled program families."""
    return open_models(spark, data_dir, settings).union_programs


def student_dimension(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the student dimension, with one wide row per student and year."""
    return open_models(spark, data_dir, settings).student_dimension


def student_subgroups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each student's reporting subgroups in long format, with display names."""
    models = open_models(spark, data_dir, settings)
    wide_df = models.described_students().select(
        *STUDENT_KEY, *subgroups.SUBGROUP_CATEGORIES
    )
    return subgroups.label_subgroups(
        subgroups.unpivot_subgroups(wide_df),
        models.rules["subgroup_category_display_names"],
        models.rules["subgroup_value_display_names"],
    )


def link_students(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve each student record to a person across districts and years."""
    return identity.link_students(
        open_models(spark, data_dir, settings).student_identities
    )


def fuzzy_student_matches(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    min_score: float = 0.7,
) -> DataFrame:
    """Find likely duplicate students across districts for manual review."""
    identities = open_models(spark, data_dir, settings).student_identities
    return identity.find_fuzzy_matches(identities, min_score)
