"""Catalog of materialized models, their dependencies and their build order."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from graphlib import CycleError, TopologicalSorter

from rollbook.grain import (
    RESOURCE,
    SCHOOL_KEY,
    SCOPE_KEY,
    STUDENT_KEY,
    STUDENT_SCHOOL_KEY,
    STUDENT_SECTION_KEY,
)
from rollbook.sources.resources import PROGRAM_FAMILIES
from rollbook.sources.sql_models import SqlModel


@dataclass(frozen=True)
class WarehouseModel:
    """A property of ``Models`` that is materialized as a table, with its dependencies.

    A scope's rows must depend only on that scope, so that scopes can be refreshed independently.
    """

    name: str
    layer: str
    key: Sequence[str]
    resources: Sequence[str]
    builds_on: Sequence[str] = ()
    domain: str | None = None
    reads_cards: bool = False
    expands_cards: bool = False
    is_core: bool = True

    @property
    def inputs(self) -> list[tuple[str, str]]:
        """The layer and name of each upstream model that this model reads directly."""
        return [(MODELS[name].layer, name) for name in self.builds_on]

    def all_resources(self) -> set[str]:
        """Return the resources this model reads directly or through upstream models."""
        return set(self.resources).union(
            *(MODELS[name].all_resources() for name in self.builds_on)
        )

    def reads_code_lists(self) -> bool:
        reads_indirectly = any(
            MODELS[name].reads_code_lists() for name in self.builds_on
        )
        return self.name == "code_lists" or reads_indirectly


type Model = WarehouseModel | SqlModel

MODELS = {
    model.name: model
    for model in (
        WarehouseModel(
            "valid_enrollments",
            "build",
            key=[*STUDENT_SCHOOL_KEY, "entry_date"],
            resources=["studentSchoolAssociations"],
        ),
        WarehouseModel(
            "school_days",
            "build",
            key=[*SCHOOL_KEY, "calendar_date"],
            resources=["calendarDates"],
        ),
        WarehouseModel(
            "daily_attendance",
            "wh",
            key=[*STUDENT_SCHOOL_KEY, "calendar_date"],
            resources=["studentSchoolAttendanceEvents"],
            builds_on=["valid_enrollments", "school_days"],
            reads_cards=True,
            expands_cards=True,
        ),
        WarehouseModel(
            "chronic_absence",
            "wh",
            key=STUDENT_SCHOOL_KEY,
            resources=["studentSchoolAttendanceEvents"],
            builds_on=["valid_enrollments", "school_days"],
            reads_cards=True,
        ),
        WarehouseModel(
            "student_dimension",
            "wh",
            key=STUDENT_KEY,
            resources=[
                "students",
                "studentEducationOrganizationAssociations",
                "studentProgramAssociations",
                PROGRAM_FAMILIES["special_ed"],
            ],
            builds_on=["valid_enrollments"],
        ),
        WarehouseModel(
            "section_roster",
            "wh",
            key=[*STUDENT_SECTION_KEY, "begin_date"],
            resources=[
                "studentSectionAssociations",
                "staffSectionAssociations",
                "sections",
                "courseOfferings",
                "courses",
                "sessions",
            ],
        ),
        WarehouseModel(
            "org_hierarchy",
            "wh",
            key=SCHOOL_KEY,
            resources=["schools", "localEducationAgencies", "stateEducationAgencies"],
        ),
        WarehouseModel(
            "grade_points",
            "wh",
            key=[*STUDENT_SECTION_KEY, "period_sequence"],
            resources=["grades"],
        ),
        WarehouseModel(
            "union_programs",
            "wh",
            key=[*STUDENT_KEY, "program_family", "program_name", "begin_date"],
            resources=list(PROGRAM_FAMILIES.values()),
        ),
        WarehouseModel(
            "classify_actions",
            "wh",
            key=[*STUDENT_KEY, "action_id", "discipline_action"],
            resources=["disciplineActions"],
            domain="discipline",
        ),
        WarehouseModel(
            "assessment_scores",
            "wh",
            key=[*SCOPE_KEY, "result_id"],
            resources=["studentAssessments"],
            domain="assessment",
        ),
        WarehouseModel(
            "gpa_summary", "wh", key=STUDENT_KEY, resources=["grades"], is_core=False
        ),
        WarehouseModel(
            "code_lists",
            "build",
            key=[*RESOURCE, "namespace", "code_value"],
            resources=[],
            is_core=False,
        ),
        WarehouseModel(
            "resolve_descriptors",
            "wh",
            key=[*STUDENT_SCHOOL_KEY, "entry_date"],
            resources=["studentSchoolAssociations"],
            builds_on=["code_lists"],
            is_core=False,
        ),
    )
}

CORE_MODELS = tuple(name for name, model in MODELS.items() if model.is_core)


def resolve_build_order(
    models: Sequence[Model],
    selected_names: Collection[str] | None,
    is_available: Callable[[str, str], bool],
) -> list[list[Model]]:
    """Topologically sort the selected models (all if ``None``) and their dependencies into levels.

    Each level depends only on earlier ones. Raises ``ValueError`` for a duplicate model name, a
    dependency cycle, or an input that is neither a model nor accepted by ``is_available``.
    """
    models_by_table = {(model.layer, model.name): model for model in models}
    if len({model.name for model in models}) < len(models):
        raise ValueError("two models have the same name")
    dependencies = {}
    pending = [
        table
        for table in models_by_table
        if selected_names is None or table[1] in selected_names
    ]
    while pending:
        model = models_by_table[table := pending.pop()]
        if unknown := [
            t for t in model.inputs if t not in models_by_table and not is_available(*t)
        ]:
            raise ValueError(
                f"{model.name} reads the unknown table {'.'.join(unknown[0])}"
            )
        dependencies[table] = [
            upstream for upstream in model.inputs if upstream in models_by_table
        ]
        pending += [
            upstream for upstream in dependencies[table] if upstream not in dependencies
        ]

    sorter = TopologicalSorter(dependencies)
    levels = []
    try:
        sorter.prepare()
    except CycleError as error:
        cycle = " -> ".join(name for _, name in error.args[1])
        raise ValueError(f"models read each other in a cycle: {cycle}") from error
    while ready := sorted(sorter.get_ready()):
        levels.append([models_by_table[table] for table in ready])
        sorter.done(*ready)
    return levels
