-- uses: current_organizations
SELECT
    tenant_code, api_year, pulled,
    TRY_CAST(doc ->> '$.networkId' AS BIGINT) AS network_id,
    TRY_CAST(doc ->> '$.educationOrganizationReference.educationOrganizationId' AS BIGINT)
        AS org_id,
    TRY_CAST(doc ->> '$.beginDate' AS DATE) AS begin_date,
    TRY_CAST(doc ->> '$.endDate' AS DATE) AS end_date
FROM current_organizations
WHERE name = 'educationOrganizationNetworkAssociations'
    AND network_id IS NOT NULL AND org_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tenant_code, api_year, network_id, org_id
    ORDER BY pulled DESC
) = 1
