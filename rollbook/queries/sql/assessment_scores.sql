-- uses: staged_results, rules
WITH fed AS (
    SELECT
        tenant_code, api_year, result_id,
        cells[4] AS target,
        score ->> '$.result' AS text,
        TRY_CAST(regexp_extract(text, '^[+-]?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS number
    FROM (SELECT *, unnest(scores) AS score FROM staged_results)
    JOIN rules
        ON rule_table = 'assessment_scores' AND cells[1] = assessment_identifier
        AND cells[2] = namespace AND cells[3] = (score ->> '$.scoreName')
)
SELECT
    tenant_code, api_year, result_id, student_id, assessment_identifier, namespace,
    administration_date,
    max(number) FILTER (target = 'scale_score') AS scale_score,
    max(number) FILTER (target = 'percentile') AS percentile,
    max(text) FILTER (target = 'performance_level') AS performance_level
FROM staged_results LEFT JOIN fed USING (tenant_code, api_year, result_id)
GROUP BY ALL
