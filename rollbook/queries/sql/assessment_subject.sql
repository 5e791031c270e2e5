-- uses: staged_results, staged_assessments, rules
WITH revealed AS (
    SELECT tenant_code, api_year, result_id, max(cells[5]) AS of_score
    FROM (SELECT *, unnest(scores) AS score FROM staged_results)
    JOIN rules
        ON rule_table = 'student_assessment_subject'
        AND cells[1] = assessment_identifier AND cells[2] = namespace
        AND cells[3] = (score ->> '$.scoreName') AND cells[4] = (score ->> '$.result')
    GROUP BY ALL
)
SELECT
    tenant_code, api_year, result_id,
    coalesce(of_score, regexp_replace(subject, '^uri://[^#]*#', '')) AS academic_subject,
    CASE
        WHEN of_score IS NOT NULL THEN 'score'
        WHEN subject IS NOT NULL THEN 'assessment'
        ELSE 'none'
    END AS subject_source
FROM staged_results
LEFT JOIN revealed USING (tenant_code, api_year, result_id)
LEFT JOIN staged_assessments USING (tenant_code, api_year, assessment_identifier, namespace)
