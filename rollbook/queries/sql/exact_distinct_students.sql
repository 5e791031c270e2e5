-- The true counts that the estimate of distinct students is held against.
WITH seen AS (
    SELECT
        tenant_code,
        date_trunc('month', pull_timestamp AT TIME ZONE 'UTC')::DATE AS pull_month,
        TRY_CAST(v AS JSON) ->> '$.studentReference.studentUniqueId' AS student_id
    FROM raw_attendance
    WHERE student_id IS NOT NULL
)
SELECT
    tenant_code, pull_month,
    count(*) AS row_count,
    count(DISTINCT (tenant_code, student_id)) AS students
FROM seen
GROUP BY ROLLUP (tenant_code, pull_month)
