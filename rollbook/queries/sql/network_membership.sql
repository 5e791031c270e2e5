-- uses: staged_network_members, staged_networks, rules
WITH networks AS (
    SELECT *, regexp_replace(purpose, '^uri://[^#]*#', '') AS network_purpose FROM staged_networks
)
SELECT
    tenant_code, api_year, network_id, org_id, begin_date, end_date, network_name, network_purpose,
    cells[2] AS association_type,
    cells[3] AS network_type
FROM staged_network_members
JOIN networks USING (tenant_code, api_year, network_id)
LEFT JOIN rules ON rule_table = 'network_association_types' AND cells[1] = network_purpose
