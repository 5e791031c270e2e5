-- uses: assessment_scores
WITH best_per_day AS (
    SELECT
        tenant_code, api_year, student_id, assessment_identifier, namespace, administration_date,
        max(scale_score) AS score
    FROM assessment_scores
    WHERE student_id IS NOT NULL AND administration_date IS NOT NULL AND scale_score IS NOT NULL
    GROUP BY ALL
),
pairs AS (
    SELECT
        tenant_code, api_year, student_id, assessment_identifier, namespace,
        arg_min(score, administration_date) AS first_score,
        arg_max(score, administration_date) AS last_score
    FROM best_per_day
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT
    *,
    count(*) OVER test AS peers,
    if(
        min(first_score) OVER test = max(first_score) OVER test,
        avg(last_score) OVER test,
        regr_intercept(last_score, first_score) OVER test
            + regr_slope(last_score, first_score) OVER test * first_score
    ) AS expected_score
FROM pairs
WINDOW test AS (PARTITION BY api_year, assessment_identifier, namespace)
