-- uses: current_teaching
SELECT
    tenant_code, api_year, pulled,
    doc ->> '$.staffReference.staffUniqueId' AS staff_id,
    TRY_CAST(doc ->> '$.educationOrganizationReference.educationOrganizationId' AS BIGINT)
        AS org_id,
    TRY_CAST(doc ->> '$.beginDate' AS DATE) AS begin_date,
    TRY_CAST(doc ->> '$.endDate' AS DATE) AS end_date,
    doc ->> '$.staffClassificationDescriptor' AS classification
FROM current_teaching
WHERE name = 'staffEducationOrganizationAssignmentAssociations'
    AND staff_id IS NOT NULL AND org_id IS NOT NULL
    AND begin_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tenant_code, api_year, staff_id, org_id, begin_date
    ORDER BY pulled DESC
) = 1
