-- uses: current_organizations
SELECT
    tenant_code, api_year, pulled,
    doc ->> '$.learningStandardId' AS standard_id,
    doc ->> '$.parentLearningStandardId' AS parent_id
FROM current_organizations
WHERE name = 'learningStandards'
    AND standard_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tenant_code, api_year, standard_id
    ORDER BY pulled DESC
) = 1
