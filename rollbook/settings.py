"""Deployment settings: business rules, feature flags and their defaults."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from pathlib import Path
from typing import Any, NamedTuple

from rollbook.functions.dates import SchoolYear
from rollbook.functions.payload import Field
from rollbook.sources.resources import RESOURCES, Resource


class MetricBand(NamedTuple):
    """A labeled metric range with an exclusive lower bound and an inclusive upper bound."""

    lower: float
    upper: float
    level: int
    label: str
    color: str


class LetterGrade(NamedTuple):
    """A lowercase letter grade with its GPA points, GPA exclusion flag and D/F flag.

    If ``grade_sort_index`` is not set, the grade sorts by its position in the scale.
    """

    letter_grade: str
    gpa_points: float | None
    exclude_from_gpa: bool
    is_dorf: bool
    grade_sort_index: int | None = None


# Attendance levels by attendance rate in percent.
ATTENDANCE_BANDS = (
    MetricBand(-1, 80, 4, "4 - Severe Chronic Absence", "red"),
    MetricBand(80, 90, 3, "3 - Moderate Chronic Absence", "orange"),
    MetricBand(90, 95, 2, "2 - At Risk Attendance", "yellow"),
    MetricBand(95, 101, 1, "1 - Satisfactory Attendance", "green"),
)

# The four-point letter scale in sort order: letter, GPA points, excluded from GPA, is a D or F.
LETTER_SCALE = (
    LetterGrade("a+", 4.0, False, False),
    LetterGrade("a", 4.0, False, False),
    LetterGrade("a-", 3.7, False, False),
    LetterGrade("b+", 3.3, False, False),
    LetterGrade("b", 3.0, False, False),
    LetterGrade("b-", 2.7, False, False),
    LetterGrade("c+", 2.3, False, False),
    LetterGrade("c", 2.0, False, False),
    LetterGrade("c-", 1.7, False, False),
    LetterGrade("d+", 1.3, False, True),
    LetterGrade("d", 1.0, False, True),
    LetterGrade("d-", 0.7, False, True),
    LetterGrade("f+", 0.0, False, True),
    LetterGrade("f", 0.0, False, True),
    LetterGrade("f-", 0.0, False, True),
    LetterGrade("cr", 0.0, True, False),
    LetterGrade("i", 0.0, False, True),
    LetterGrade("nc", None, True, True),
    LetterGrade("p", None, True, False),
)

# Surrogate key -> its natural key columns, in addition to tenant and year.
SURROGATE_KEYS = {
    "k_student": ("student_id",),
    "k_school": ("school_id",),
    "k_org": ("org_id",),
    "k_staff": ("staff_id",),
    "k_contact": ("contact_id",),
    "k_course": ("course_code",),
    "k_section": ("section_id",),
    "k_incident": ("incident_id",),
    "k_student_section": ("student_id", "section_id", "begin_date"),
}


def _columns_of_type(value_type: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, value_type)


# Rule table -> its allowed output columns and their types. Declaring them keeps table schemas
# stable when rules are edited. A rule table that is not listed gets one column for each name
# that its rules use.
PIVOT_COLUMNS = {
    "student_characteristics": _columns_of_type(
        "flag", "is_economic_disadvantaged", "is_foster", "is_homeless"
    ),
    "course_level_characteristics": _columns_of_type(
        "flag",
        "is_advanced",
        "is_ap",
        "is_basic",
        "is_core_subject",
        "is_cte",
        "is_distance_learning",
        "is_dual_credit",
        "is_ell",
        "is_honors",
        "is_ib",
        "is_remedial",
        "is_swd",
    ),
    "student_indicators": {
        "has_home_internet": "boolean",
        "device_count": "int",
        "bus_miles": "double",
        "first_enrolled_on": "date",
        "advisor": "string",
    },
    "id_types_student": _columns_of_type(
        "string", "state_student_id", "district_student_id", "local_student_id"
    ),
    "id_types_staff": _columns_of_type(
        "string", "state_staff_id", "district_staff_id", "local_staff_id"
    ),
    "id_types_ed_org": _columns_of_type("string", "state", "local", "nces"),
    "id_types_course": _columns_of_type(
        "string", "school_course_code", "state_course_code"
    ),
    "parent_email_types": _columns_of_type("string", "home_email", "work_email"),
    "parent_phone_number_types": _columns_of_type(
        "string", "home_phone", "work_phone", "mobile_phone"
    ),
    "assessment_scores": {
        "scale_score": "double",
        "percentile": "double",
        "performance_level": "string",
    },
    "objective_assessment_scores": {
        "raw_score": "double",
        "performance_level": "string",
    },
}


@dataclass(frozen=True)
class AttendanceRules:
    """A student is chronically absent at or below the threshold, once enrolled long enough."""

    present_label: str = "In Attendance"
    chronic_threshold: float = 90
    chronic_min_days: int = 20
    bands: tuple[MetricBand, ...] = ATTENDANCE_BANDS


@dataclass(frozen=True)
class RaceLabels:
    """Labels for the reporting groups that do not come directly from a source race code."""

    hispanic: str = "Latinx"
    multiple: str = "Multiple"
    unknown: str = "Unknown"


@dataclass(frozen=True)
class MembershipRule:
    """The date columns that define a program membership period, and the programs to exclude."""

    begin_column: str = "begin_date"
    end_column: str = "end_date"
    excluded_programs: tuple[str, ...] = ()


@dataclass(frozen=True)
class FeatureFlags:
    """The optional domains and program families that a deployment disables."""

    disabled_domains: tuple[str, ...] = ("assessment",)
    disabled_program_families: tuple[str, ...] = ()


@dataclass(frozen=True)
class DimensionColumns:
    """The identifiers, indicators and program flags to include in the student dimension."""

    identifiers: tuple[str, ...] = ("state_student_id",)
    indicators: tuple[str, ...] = ("has_home_internet",)
    active_programs: tuple[str, ...] = ("gifted",)


@dataclass(frozen=True)
class Settings:
    """All deployment configuration except the rule tables and the endpoint catalog."""

    attendance: AttendanceRules = AttendanceRules()
    race_labels: RaceLabels = RaceLabels()
    special_ed: MembershipRule = MembershipRule()
    switches: FeatureFlags = FeatureFlags()
    school_year: SchoolYear = SchoolYear()
    student_dimension: DimensionColumns = DimensionColumns()
    voiding_withdraw_codes: tuple[str, ...] = ("No show", "Invalid enrollment")
    non_offender_roles: tuple[str, ...] = ("Victim", "Witness", "Reporter")
    letter_scale: tuple[LetterGrade, ...] = LETTER_SCALE
    default_namespace: str = "uri://core.example/"
    required_namespace: str = "core"
    resources: Mapping[str, Resource] = field(default_factory=RESOURCES.copy)
    extensions: Mapping[str, tuple[Field, ...]] | None = None
    surrogate_keys: Mapping[str, tuple[str, ...]] = field(
        default_factory=SURROGATE_KEYS.copy
    )
    pivot_columns: Mapping[str, Mapping[str, str]] = field(
        default_factory=PIVOT_COLUMNS.copy
    )

    def resource(self, name: str) -> Resource:
        """Return a resource with its extension fields, defaulting to an id-only definition."""
        resource = self.resources.get(name) or Resource(name, (Field("id", "id"),))
        return replace(resource, fields=(*resource.fields, *self.extension(name)))

    def extension(self, name: str) -> tuple[Field, ...]:
        return (self.extensions or {}).get(name) or ()


DEFAULTS = Settings()


def load_settings(path: str | Path) -> Settings:
    """Load ``Settings`` from a TOML file, using the defaults for omitted keys."""
    overrides = _lists_to_tuples(tomllib.loads(Path(path).read_text(encoding="utf-8")))
    return Settings(
        **{key: _parse_setting(key, value) for key, value in overrides.items()}
    )


def _parse_setting(key: str, value: Any) -> Any:
    match key:
        case "attendance" if "bands" in value:
            return AttendanceRules(
                **{**value, "bands": tuple(MetricBand(**b) for b in value["bands"])}
            )
        case "letter_scale":
            grade_defaults = {
                "gpa_points": None,
                "exclude_from_gpa": False,
                "is_dorf": False,
            }
            return tuple(LetterGrade(**(grade_defaults | grade)) for grade in value)
        case "extensions":
            return {name: _parse_fields(fields) for name, fields in value.items()}
        case "resources":
            return RESOURCES | {
                name: _parse_resource(name, entry) for name, entry in value.items()
            }
        case "surrogate_keys" | "pivot_columns":
            merged = {**getattr(DEFAULTS, key), **value}
            return {name: columns for name, columns in merged.items() if columns}
    if not hasattr(DEFAULTS, key):
        raise ValueError(f"unknown setting {key!r}")
    return (
        replace(getattr(DEFAULTS, key), **value) if isinstance(value, dict) else value
    )


def _parse_resource(name: str, entry: Mapping[str, Any]) -> Resource:
    export = entry.get("export", RESOURCES[name].export if name in RESOURCES else None)
    return Resource(
        name,
        _parse_fields(entry["key"]),
        _parse_fields(entry.get("fields", ())),
        export,
    )


def _parse_fields(entries: tuple[Mapping[str, Any], ...]) -> tuple[Field, ...]:
    return tuple(
        Field(**{**entry, "fields": _parse_fields(entry.get("fields", ()))})
        for entry in entries
    )


def _lists_to_tuples(value: Any) -> Any:
    if isinstance(value, dict):
        return {key: _lists_to_tuples(item) for key, item in value.items()}
    return tuple(map(_lists_to_tuples, value)) if isinstance(value, list) else value
