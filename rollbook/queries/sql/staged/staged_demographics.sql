-- uses: current_students
SELECT
    tenant_code, api_year, pulled,
    doc ->> '$.studentReference.studentUniqueId' AS student_id,
    TRY_CAST(doc ->> '$.educationOrganizationReference.educationOrganizationId' AS BIGINT)
        AS org_id,
    doc ->> '$.sexDescriptor' AS sex,
    TRY_CAST(doc ->> '$.hispanicLatinoEthnicity' AS BOOLEAN) AS is_hispanic,
    doc ->> '$.limitedEnglishProficiencyDescriptor' AS lep,
    list_filter(doc ->> '$.races[*]', lambda d: d IS NOT NULL) AS races,
    list_filter(doc ->> '$.characteristics[*]', lambda d: d IS NOT NULL) AS characteristics,
    doc -> '$.indicators[*]' AS indicators,
    doc -> '$.addresses[*]' AS addresses,
    doc -> '$.identificationCodes[*]' AS identifiers
FROM current_students
WHERE name = 'studentEducationOrganizationAssociations'
    AND student_id IS NOT NULL AND org_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tenant_code, api_year, student_id, org_id
    ORDER BY pulled DESC
) = 1
