-- uses: current_outcomes
SELECT
    tenant_code, api_year, pulled,
    doc ->> '$.studentAssessmentIdentifier' AS result_id,
    doc ->> '$.studentReference.studentUniqueId' AS student_id,
    doc ->> '$.assessmentIdentifier' AS assessment_identifier,
    doc ->> '$.namespace' AS namespace,
    TRY_CAST(doc ->> '$.administrationDate' AS DATE) AS administration_date,
    doc -> '$.scoreResults[*]' AS scores,
    doc -> '$.objectives[*]' AS objectives
FROM current_outcomes
WHERE name = 'studentAssessments'
    AND result_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tenant_code, api_year, result_id
    ORDER BY pulled DESC
) = 1
