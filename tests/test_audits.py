from rollbook.queries import audits
from tests.support.inputs import multiset, rows
from tests.support.school import mark


def test_load_audit_counts_duplicates_and_files_exactly_at_each_grain(inputs):
    for row_number in (1, 63, 64, 64, 2**40):
        inputs.add("students", pull=1).update(
            filename="shared", file_row_number=row_number
        )
    inputs.add("grades", pull=2).update(filename="shared", file_row_number=63)
    inputs.add("grades", pull=3, tenant="south")
    audit_df = inputs.run(audits.load_audit).where("grain != 'year'")
    assert rows(
        audit_df, "tenant_code name row_count repeated_rows file_count is_stale"
    ) == multiset(
        ("north", "students", 5, 1, 1, True),
        ("north", "grades", 1, 0, 1, False),
        ("south", "grades", 1, 0, 1, False),
        ("north", None, 6, 2, 1, False),
        ("south", None, 1, 0, 1, False),
        (None, None, 7, 2, 2, False),
    )


def test_only_core_namespace_endpoints_are_required(inputs):
    inputs.endpoint("locations", is_required=True, enabled=False, description="Rooms")
    inputs.endpoint("busRoutes", is_required=True, namespace="state")
    inputs.add("lockers", table="raw_students")
    columns = "name row_count is_required is_missing description"
    assert rows(inputs.run(audits.required_coverage), columns) == multiset(
        ("locations", 0, True, True, "Rooms"),
        ("lockers", 1, False, False, "[NO DESCRIPTION FOUND]"),
    )


def test_schema_drift_shares_include_empty_objects_and_exclude_invalid_payloads(inputs):
    for payload in (
        '{"a": 1.5, "b": null}',
        '{"a": "1", "b": [1]}',
        '{"a": 2}',
        "{}",
        "[]",
    ):
        inputs.add("students", payload)
    inputs.add("students", '{"a": 1, "a": 2}')
    assert rows(
        inputs.run(audits.payload_schema_drift), "field json_type share"
    ) == multiset(
        ("a", "number", 0.5),
        ("a", "string", 0.25),
        ("b", "null", 0.25),
        ("b", "array", 0.25),
    )


def test_tenant_scope_requires_exact_grant_match_unless_bypassed(inputs):
    inputs.rules("tenant_grants", "reader,north", "reader,north", "reader,SOUTH")
    for tenant in ("north", "south"):
        mark(inputs, "1", 1, tenant=tenant)

    def get_visible_tenants(**options):
        return rows(inputs.run(audits.tenant_scope, **options), "tenant_code")

    assert get_visible_tenants(principal="reader") == multiset("north")
    assert get_visible_tenants(principal="stranger") == multiset()
    assert get_visible_tenants(principal="stranger", bypass=True) == multiset(
        "north", "south"
    )
