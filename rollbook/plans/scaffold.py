"""Scaffolding for the manually maintained config files of a new deployment."""

from rollbook.settings import Settings
from rollbook.sources.location import Location
from rollbook.sources.resources import PROGRAM_FAMILIES
from rollbook.sources.rules import RULE_LAYOUTS
from rollbook.sources.schemas import ENDPOINTS_SCHEMA


def scaffold_project(project_dir: Location, settings: Settings) -> list[str]:
    """Write an endpoint catalog of the known resources and a header-only CSV for each rule table.

    Existing files are never overwritten. Returns the names of the files created.
    """
    if any(
        (project_dir / table).exists()
        for table in ("endpoints.parquet", "rule_lines.parquet")
    ):
        raise FileExistsError(
            f"new CSV files would hide the Parquet inputs in {project_dir.uri}"
        )
    family_by_resource = {
        resource: family for family, resource in PROGRAM_FAMILIES.items()
    }
    default_flags = {"enabled": "true", "fetch_deletes": "true", "is_required": "true"}
    catalog_rows = [ENDPOINTS_SCHEMA.names]
    for name in settings.resources:
        endpoint = default_flags | {
            "name": name,
            "namespace": settings.required_namespace,
            "program_family": family_by_resource.get(name, ""),
        }
        catalog_rows.append(
            [endpoint.get(column, "") for column in ENDPOINTS_SCHEMA.names]
        )
    rows_by_file = {"endpoints.csv": catalog_rows} | {
        f"rules/{name}.csv": [layout.columns] for name, layout in RULE_LAYOUTS.items()
    }
    missing_files = [name for name in rows_by_file if not (project_dir / name).exists()]
    for name in missing_files:
        (project_dir / name).create(
            "".join(",".join(row) + "\n" for row in rows_by_file[name]).encode()
        )
    return missing_files
