-- uses: current_organizations
SELECT
    tenant_code, api_year, pulled,
    doc ->> '$.assessmentIdentifier' AS assessment_identifier,
    doc ->> '$.namespace' AS namespace,
    doc ->> '$.academicSubjectDescriptor' AS subject
FROM current_organizations
WHERE name = 'assessments'
    AND assessment_identifier IS NOT NULL AND namespace IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tenant_code, api_year, assessment_identifier, namespace
    ORDER BY pulled DESC
) = 1
