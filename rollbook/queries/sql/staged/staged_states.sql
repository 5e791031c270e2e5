-- uses: current_organizations
SELECT
    tenant_code, api_year, pulled,
    TRY_CAST(doc ->> '$.stateEducationAgencyId' AS BIGINT) AS sea_id,
    doc ->> '$.nameOfInstitution' AS sea_name
FROM current_organizations
WHERE name = 'stateEducationAgencies'
    AND sea_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tenant_code, api_year, sea_id
    ORDER BY pulled DESC
) = 1
