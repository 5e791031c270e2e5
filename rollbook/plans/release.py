"""Atomic publishing of multiple tables as a single release.

Each table gets a new version that stays pending until the release manifest exists. The manifest is
written last, so it commits all versions at once. An interrupted release never writes its manifest.
"""

import json
from collections.abc import Mapping
from dataclasses import replace

from rollbook.sources.dataset import Warehouse
from rollbook.sources.table import Table, TableVersion

_LAYER = "releases"


def reserve_release_number(warehouse: Warehouse) -> int:
    """Reserve the next release number. Rejected or interrupted releases still consume theirs."""
    return (warehouse.layer(_LAYER) / "_attempts").claim_number()


def publish_release(
    warehouse: Warehouse,
    release_number: int,
    versions: Mapping[tuple[str, str], TableVersion],
) -> None:
    """Atomically publish the given table versions, keyed by layer and table name."""
    releases_dir = warehouse.layer(_LAYER)
    filename = f"{release_number:08d}.json"
    manifest = []
    for (layer, name), version in versions.items():
        table = warehouse.table(layer, name).pinned()
        manifest_path = f"../../{releases_dir.name}/{filename}"
        table.publish(
            replace(
                version,
                notes=version.notes | {"release": release_number},
                awaits=manifest_path,
            )
        )
        manifest.append([layer, name, table.number + 1])
    (releases_dir / filename).create(json.dumps(manifest).encode())


def get_latest_release(warehouse: Warehouse) -> dict[str, Table]:
    """Return the latest release's tables by name, pinned to that release for consistent reads."""
    releases_dir = warehouse.layer(_LAYER)
    latest_filename = releases_dir.last_name("[0-9]*.json")
    manifest = (
        json.loads((releases_dir / latest_filename).read_bytes())
        if latest_filename
        else []
    )
    return {
        name: Table(warehouse.layer(layer) / name, version)
        for layer, name, version in manifest
    }
