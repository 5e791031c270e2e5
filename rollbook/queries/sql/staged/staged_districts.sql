-- uses: current_organizations
SELECT
    tenant_code, api_year, pulled,
    TRY_CAST(doc ->> '$.localEducationAgencyId' AS BIGINT) AS lea_id,
    doc ->> '$.nameOfInstitution' AS lea_name,
    TRY_CAST(doc ->> '$.stateEducationAgencyId' AS BIGINT) AS sea_id
FROM current_organizations
WHERE name = 'localEducationAgencies'
    AND lea_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tenant_code, api_year, lea_id
    ORDER BY pulled DESC
) = 1
