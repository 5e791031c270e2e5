-- uses: staged_results, rules
WITH scores AS (
    SELECT
        tenant_code, api_year, result_id, student_id, assessment_identifier, namespace,
        objective ->> '$.identificationCode' AS objective_code,
        unnest(list_append(json_extract(objective, '$.scoreResults[*]'), NULL)) AS score
    FROM (SELECT *, unnest(objectives) AS objective FROM staged_results)
)
SELECT
    tenant_code, api_year, result_id, objective_code, student_id,
    max(TRY_CAST(regexp_extract(score ->> '$.result', '^[+-]?[0-9]+(\.[0-9]+)?$') AS DOUBLE))
        FILTER (cells[5] = 'raw_score') AS raw_score,
    max(score ->> '$.result') FILTER (cells[5] = 'performance_level') AS performance_level
FROM scores
LEFT JOIN rules
    ON rule_table = 'objective_assessment_scores' AND cells[1] = assessment_identifier
    AND cells[2] = namespace AND cells[3] = objective_code AND cells[4] = (score ->> '$.scoreName')
WHERE objective_code IS NOT NULL
GROUP BY ALL
