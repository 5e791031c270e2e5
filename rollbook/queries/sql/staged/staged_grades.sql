-- uses: current_outcomes
SELECT
    tenant_code, api_year, pulled,
    doc ->> '$.studentReference.studentUniqueId' AS student_id,
    doc ->> '$.sectionReference.sectionIdentifier' AS section_id,
    TRY_CAST(doc ->> '$.periodSequence' AS BIGINT) AS period_sequence,
    doc ->> '$.letterGradeEarned' AS letter
FROM current_outcomes
WHERE name = 'grades'
    AND student_id IS NOT NULL AND section_id IS NOT NULL
    AND period_sequence IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tenant_code, api_year, student_id, section_id, period_sequence
    ORDER BY pulled DESC
) = 1
