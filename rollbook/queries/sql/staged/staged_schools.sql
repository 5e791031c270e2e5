-- uses: current_organizations
SELECT
    tenant_code, api_year, pulled,
    TRY_CAST(doc ->> '$.schoolId' AS BIGINT) AS school_id,
    doc ->> '$.nameOfInstitution' AS school_name,
    TRY_CAST(doc ->> '$.localEducationAgencyId' AS BIGINT) AS lea_id,
    doc -> '$.identificationCodes[*]' AS identifiers
FROM current_organizations
WHERE name = 'schools'
    AND school_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tenant_code, api_year, school_id
    ORDER BY pulled DESC
) = 1
