-- uses: current_organizations
SELECT
    tenant_code, api_year, pulled,
    doc ->> '$.courseCode' AS course_code,
    doc ->> '$.courseTitle' AS course_title,
    doc ->> '$.academicSubjectDescriptor' AS subject,
    list_filter(doc ->> '$.levelCharacteristics[*]', lambda d: d IS NOT NULL) AS characteristics,
    doc -> '$.identificationCodes[*]' AS identifiers
FROM current_organizations
WHERE name = 'courses'
    AND course_code IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tenant_code, api_year, course_code
    ORDER BY pulled DESC
) = 1
