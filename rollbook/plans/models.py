"""Define the shared models derived from raw rows, rules and settings."""

import hashlib
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import replace
from functools import cache, cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.naming import REJECTS_TABLE, is_descriptor_list
from rollbook.grain import (
    RESOURCE,
    STUDENT_KEY,
    STUDENT_SCHOOL_KEY,
    STUDENT_SECTION_KEY,
)
from rollbook.operators import (
    assessments,
    attendance,
    code_lists,
    crosswalks,
    discipline,
    enrollment,
    families,
    grades,
    organizations,
    programs,
    staging,
    students,
    teaching,
)
from rollbook.operators.records import RECORD_VERSION_ORDER
from rollbook.operators.relational import deduplicate_by_max, union_all
from rollbook.settings import DEFAULTS, MetricBand, LetterGrade, Settings
from rollbook.sources.dataset import Dataset, Warehouse
from rollbook.sources.raw import RawSource, RawStore
from rollbook.sources.resources import PROGRAM_FAMILIES, Resource
from rollbook.sources.rules import RuleBook
from rollbook.sources.table import Table

# Enrollment column prefix -> code list used to resolve its descriptor.
_ENROLLMENT_CODE_LISTS = {
    "grade": "gradeLevelDescriptors",
    "exit": "exitWithdrawTypeDescriptors",
}
_ATTENDANCE_METRIC = "absentee_category"


def open_models(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> "Models":
    """Create ``Models`` from the raw rows and rule tables in ``data_dir``.

    If the directory also contains up-to-date staging tables, the models read from those.
    """
    dataset = Dataset(spark, data_dir)

    def read_staging_if_current(name: str) -> DataFrame | None:
        table = Warehouse(dataset.folder).staging_table(name)
        return table.read() if models.is_staged_in(table, name) else None

    models = Models(
        spark,
        dataset.raw,
        dataset.rules,
        settings,
        staging_table=read_staging_if_current,
    )
    return models


def digest(*parts: object) -> str:
    """Return a truncated SHA-256 hash of the given values for change detection."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:32]


class Models:
    """Lazy DataFrames for the staged resources and the tables shared by multiple jobs.

    By default, each is computed from the raw JSON. If ``staging_table`` returns a stored table for
    a resource name, that table is used instead and JSON parsing is skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw: RawSource,
        rules: RuleBook,
        settings: Settings = DEFAULTS,
        row_filter: Column | None = None,
        staging_table: Callable[[str], DataFrame | None] = lambda name: None,
    ) -> None:
        self.spark = spark
        self.raw = raw
        self.rules = rules
        self.settings = settings
        self._row_filter = row_filter
        self._staging_table = cache(staging_table)

    def where(self, row_filter: Column) -> Self:
        """Return a copy restricted to the raw rows and tombstones that match ``row_filter``."""
        if self._row_filter is not None:
            row_filter &= self._row_filter
        return type(self)(self.spark, self.raw, self.rules, self.settings, row_filter)

    def from_stored(
        self, rules: RuleBook, staging_dfs: Mapping[str, DataFrame]
    ) -> Self:
        """Return a copy backed by the given stored rule tables and staging tables."""
        return type(self)(
            self.spark,
            self.raw,
            rules,
            self.settings,
            self._row_filter,
            staging_dfs.get,
        )

    def reading(self, **overrides: DataFrame) -> Self:
        """Return a copy in which the given DataFrames override the models of the same name."""
        models = type(self)(
            self.spark,
            self.raw,
            self.rules,
            self.settings,
            self._row_filter,
            self._staging_table,
        )
        vars(models).update(overrides)
        return models

    def fingerprint(self) -> str:
        """Return a hash of the rules and settings. Stored models are stale when it changes."""
        return digest(self.settings, self.rules.checksum)

    def volumes(self, names: Collection[str], include_code_lists: bool) -> DataFrame:
        """Return the raw row count (including tombstones) and last pull time per scope and ``name``.

        Raw data is append-only, so the result changes with every load, even one that brings a
        late-arriving older pull. An unfiltered ``RawStore`` uses its file registry to avoid a scan.
        """
        if isinstance(self.raw, RawStore) and self._row_filter is None:
            is_input = F.col("name").isin(*names) | (
                is_descriptor_list() & F.lit(include_code_lists)
            )
            df = self.raw.files_loaded_after(0).where(
                F.col("target_table") != REJECTS_TABLE
            )
            df = df.where(is_input)
            row_count = F.sum("row_count")
        else:
            input_dfs = list(
                self.raw_rows([self.settings.resource(name) for name in sorted(names)])
            )
            df = union_all(input_dfs + ([self.raw_codes] if include_code_lists else []))
            row_count = F.count("*")
        return df.groupBy(*RESOURCE).agg(
            row_count, F.max(F.unix_micros("pull_timestamp"))
        )

    def staging_mark(self, name: str) -> str | None:
        """Return a fingerprint of the raw data version and resource definition, or None if unknown."""
        version = self.raw.version()
        if version is None or self._row_filter is not None:
            return None
        return digest(
            version, self.settings.resource(name), self.settings.surrogate_keys
        )

    def is_staged_in(self, table: Table, name: str) -> bool:
        """Return whether the resource's stored staging table is known to be up to date."""
        fingerprint = self.staging_mark(name)
        return fingerprint is not None and table.notes().get("mark") == fingerprint

    def raw_rows(self, resources: Sequence[Resource]) -> tuple[DataFrame, DataFrame]:
        """Return the raw record versions and tombstones for the given resources."""
        records_df = self.raw.rows(resources)
        tombstones_df = self.raw.tombstones(resources)
        if self._row_filter is None:
            return records_df, tombstones_df
        return records_df.where(self._row_filter), tombstones_df.where(self._row_filter)

    def staged(self, name: str) -> DataFrame:
        """Return a resource's current, typed rows, deduplicated by natural key."""
        if (stored_df := self._staging_table(name)) is not None:
            return stored_df
        return staging.deduplicate_by_natural_key(
            self.keyed(name), self.settings.resource(name)
        )

    def keyed(self, name: str) -> DataFrame:
        """Like ``staged``, but may contain duplicate keys. Saves a shuffle when those are harmless."""
        if (stored_df := self._staging_table(name)) is not None:
            return stored_df
        return self._keyed_alike([self.settings.resource(name)])

    def staged_together(self, names: Iterable[str]) -> DataFrame:
        """Union several staged resources, identified by a ``name`` column.

        Resources with the same key and fields are processed in a single pass.
        """
        dfs, resources_by_schema = [], defaultdict(list)
        for resource in map(self.settings.resource, names):
            if (stored_df := self._staging_table(resource.name)) is not None:
                dfs.append(stored_df.withColumn("name", F.lit(resource.name)))
            else:
                resources_by_schema[resource.key, resource.fields].append(resource)
        for resources in resources_by_schema.values():
            key = [*RESOURCE, *resources[0].key_columns]
            dfs.append(
                deduplicate_by_max(
                    self._keyed_alike(resources), key, RECORD_VERSION_ORDER
                )
            )
        return union_all(dfs)

    def _keyed_alike(self, resources: Sequence[Resource]) -> DataFrame:
        return staging.get_keyed_records(*self.raw_rows(resources), resources[0])

    def pivot_rules(self, name: str) -> tuple[DataFrame, crosswalks.PivotColumns]:
        """Return a rule table and its allowed pivot columns."""
        return self.rules[name], self.settings.pivot_columns.get(name)

    @cached_property
    def enrollments_with_plan(self) -> DataFrame:
        return enrollment.valid_enrollments(
            self.staged("studentSchoolAssociations"),
            self.settings.voiding_withdraw_codes,
        )

    @cached_property
    def valid_enrollments(self) -> DataFrame:
        return self.enrollments_with_plan.drop("plan_name")

    @cached_property
    def raw_codes(self) -> DataFrame:
        df = self.raw.descriptors()
        return df if self._row_filter is None else df.where(self._row_filter)

    @cached_property
    def code_lists(self) -> DataFrame:
        return code_lists.filter_valid_codes(
            code_lists.get_latest_pull_codes(code_lists.parse_codes(self.raw_codes))
        )

    @cached_property
    def resolve_descriptors(self) -> DataFrame:
        df = self.staged("studentSchoolAssociations")
        namespace = self.settings.default_namespace
        for prefix, name in _ENROLLMENT_CODE_LISTS.items():
            df = code_lists.resolve_descriptor(
                df, prefix, self.code_lists, name, namespace
            )
        suffixes = ("namespace", "code", "description")
        resolved_columns = (
            f"{prefix}_{suffix}"
            for prefix in _ENROLLMENT_CODE_LISTS
            for suffix in suffixes
        )
        return df.select(*enrollment.ENROLLMENT_KEY, *resolved_columns)

    @cached_property
    def school_days(self) -> DataFrame:
        return attendance.school_days(
            self.staged("calendarDates"),
            self.rules["calendar_events"],
            self.settings.default_namespace,
        )

    def classified(self, events_df: DataFrame) -> DataFrame:
        return attendance.classify_attendance(
            events_df, self.rules["attendance_events"], self.settings.default_namespace
        )

    @cached_property
    def school_cards(self) -> DataFrame:
        events_df = self.classified(self.keyed("studentSchoolAttendanceEvents"))
        return attendance.school_cards(
            self.valid_enrollments, self.school_days, events_df
        )

    @cached_property
    def section_cards(self) -> DataFrame:
        return attendance.section_cards(
            self.staged("studentSectionAssociations"),
            self.staged("sections"),
            self.school_days,
            self.classified(self.keyed("studentSectionAttendanceEvents")),
        )

    @cached_property
    def daily_attendance(self) -> DataFrame:
        present_label = self.settings.attendance.present_label
        return attendance.daily_attendance(
            self.school_cards, STUDENT_SCHOOL_KEY, present_label
        )

    @cached_property
    def chronic_absence(self) -> DataFrame:
        rules = self.settings.attendance
        category_rows = self.rules.listed("absentee_categories")
        bands = sorted(
            MetricBand(*row[1:])
            for row in category_rows
            if row.metric_name == _ATTENDANCE_METRIC
        )
        return attendance.chronic_absence(
            self.school_cards, replace(rules, bands=tuple(bands) or rules.bands)
        )

    @cached_property
    def profiles(self) -> DataFrame:
        return students.build_student_profiles(
            self.keyed("studentEducationOrganizationAssociations"),
            self.settings.race_labels,
        )

    def described_students(self, *pivots: crosswalks.ListPivot) -> DataFrame:
        """Build the base student dimension with only the requested pivots."""
        return students.build_student_dimension(
            self.staged("students"),
            self.profiles,
            self.valid_enrollments,
            self.settings.race_labels,
            *pivots,
        )

    @cached_property
    def student_identities(self) -> DataFrame:
        pivot = crosswalks.identifier_pivot(
            self.rules["id_types_student"], {"state_student_id": "string"}
        )
        state_ids_df = crosswalks.pivot_lists(self.profiles, STUDENT_KEY, pivot)
        return self.staged("students").join(state_ids_df, STUDENT_KEY, "left")

    @cached_property
    def student_dimension(self) -> DataFrame:
        config = self.settings.student_dimension
        school_year = self.settings.school_year
        identifiers = crosswalks.identifier_pivot(*self.pivot_rules("id_types_student"))
        indicators = students.build_indicator_pivot(
            *self.pivot_rules("student_indicators")
        )
        df = self.described_students(
            crosswalks.characteristic_pivot(
                *self.pivot_rules("student_characteristics")
            ),
            identifiers.with_columns(config.identifiers),
            indicators.with_columns(config.indicators),
        )
        if special_ed_resource := self.program_families.get("special_ed"):
            rules = {"is_special_ed": self.settings.special_ed}
            df = programs.add_membership_flags(
                df, self.staged(special_ed_resource), rules, school_year
            )
        df = programs.add_active_programs(
            df.drop("is_special_ed_annual"),
            self.staged("studentProgramAssociations"),
            self.rules["student_programs"],
            config.active_programs,
            school_year,
        )
        trailing_columns = ["school_id", "grade_level"]
        return df.select(
            *(name for name in df.columns if name not in trailing_columns),
            *trailing_columns,
        )

    @property
    def program_families(self) -> dict[str, str]:
        """Mapping of each enabled program family to its resource name."""
        disabled = self.settings.switches.disabled_program_families
        return {
            family: name
            for family, name in PROGRAM_FAMILIES.items()
            if family not in disabled
        }

    @cached_property
    def union_programs(self) -> DataFrame:
        # If every family is disabled, the associations only provide the schema of the empty result.
        associations_df = self.staged_together(
            (self.program_families or PROGRAM_FAMILIES).values()
        )
        return programs.union_programs(
            associations_df, self.program_families, self.settings.school_year
        )

    @cached_property
    def adults(self) -> DataFrame:
        return families.merge_adults(self.keyed("contacts"), self.keyed("parents"))

    @cached_property
    def family_links(self) -> DataFrame:
        return families.merge_links(
            self.keyed("studentContactAssociations"),
            self.keyed("studentParentAssociations"),
        )

    @cached_property
    def org_hierarchy(self) -> DataFrame:
        return organizations.org_hierarchy(
            self.staged("schools"),
            self.staged("localEducationAgencies"),
            self.staged("stateEducationAgencies"),
        )

    @cached_property
    def section_courses(self) -> DataFrame:
        return teaching.section_courses(
            self.staged("sections"), self.staged("courseOfferings")
        )

    @cached_property
    def section_roster(self) -> DataFrame:
        return teaching.section_roster(
            self.staged("studentSectionAssociations"),
            self.section_courses,
            self.staged("courses"),
            self.staged("sessions"),
            self.staged("staffSectionAssociations"),
        )

    @cached_property
    def letter_scale(self) -> DataFrame:
        grade_rows = sorted(
            self.rules.listed("letter_grades"), key=lambda row: row.letter_grade
        )
        values_by_letter = {
            letter.strip().lower(): values for letter, *values in grade_rows
        }
        scale = [
            LetterGrade(letter, *values) for letter, values in values_by_letter.items()
        ]
        return grades.build_grade_scale_table(
            self.spark, scale or self.settings.letter_scale
        )

    @cached_property
    def graded(self) -> DataFrame:
        """Grades mapped to the letter scale. Points stay as decimals so that sums are exact."""
        return grades.grade_points(self.staged("grades"), self.letter_scale)

    @cached_property
    def grade_points(self) -> DataFrame:
        return self.graded.select(
            *STUDENT_SECTION_KEY,
            "period_sequence",
            "letter_grade",
            "is_mapped",
            F.col("gpa_points").cast("double"),
            "exclude_from_gpa",
            "is_dorf",
            "grade_sort_index",
        )

    @cached_property
    def gpa_summary(self) -> DataFrame:
        return grades.gpa_summary(self.graded)

    @cached_property
    def assessment_scores(self) -> DataFrame:
        return assessments.assessment_scores(
            self.staged("studentAssessments"), *self.pivot_rules("assessment_scores")
        )

    @cached_property
    def classify_actions(self) -> DataFrame:
        return discipline.classify_actions(
            self.staged("disciplineActions"), self.rules["discipline_actions"]
        )
