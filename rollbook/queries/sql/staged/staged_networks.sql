-- uses: current_organizations
SELECT
    tenant_code, api_year, pulled,
    TRY_CAST(doc ->> '$.networkId' AS BIGINT) AS network_id,
    doc ->> '$.nameOfInstitution' AS network_name,
    doc ->> '$.networkPurposeDescriptor' AS purpose
FROM current_organizations
WHERE name = 'educationOrganizationNetworks'
    AND network_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tenant_code, api_year, network_id
    ORDER BY pulled DESC
) = 1
