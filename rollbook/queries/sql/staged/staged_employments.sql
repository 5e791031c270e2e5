-- uses: current_teaching
SELECT
    tenant_code, api_year, pulled,
    doc ->> '$.staffReference.staffUniqueId' AS staff_id,
    TRY_CAST(doc ->> '$.educationOrganizationReference.educationOrganizationId' AS BIGINT)
        AS org_id,
    TRY_CAST(doc ->> '$.hireDate' AS DATE) AS hire_date,
    TRY_CAST(doc ->> '$.endDate' AS DATE) AS end_date
FROM current_teaching
WHERE name = 'staffEducationOrganizationEmploymentAssociations'
    AND staff_id IS NOT NULL AND org_id IS NOT NULL
    AND hire_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tenant_code, api_year, staff_id, org_id, hire_date
    ORDER BY pulled DESC
) = 1
