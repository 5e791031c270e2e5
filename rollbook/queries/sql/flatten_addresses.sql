-- uses: staged_demographics
WITH elements AS (
    SELECT
        tenant_code, api_year, student_id, org_id,
        unnest(addresses) AS address,
        generate_subscripts(addresses, 1) AS place
    FROM staged_demographics
)
SELECT
    tenant_code, api_year, student_id, org_id,
    coalesce(place, 0)::INTEGER AS list_position,
    regexp_replace(address ->> '$.addressTypeDescriptor', '^uri://[^#]*#', '') AS address_type,
    address ->> '$.street' AS street,
    address ->> '$.city' AS city,
    address ->> '$.postalCode' AS postal_code
FROM staged_demographics
LEFT JOIN (SELECT * FROM elements WHERE json_type(address) != 'NULL')
    USING (tenant_code, api_year, student_id, org_id)
