-- uses: daily_attendance
WITH days AS (
    SELECT
        *,
        count(*) FILTER (is_absent < 1) OVER by_date AS breaks_so_far,
        lead(calendar_date) OVER by_date IS NULL AS is_last
    FROM daily_attendance
    WINDOW by_date AS (
        PARTITION BY tenant_code, api_year, student_id, school_id ORDER BY calendar_date
    )
)
SELECT
    tenant_code, api_year, student_id, school_id,
    min(calendar_date) AS start_date,
    max(calendar_date) AS end_date,
    count(*) AS days_missed,
    bool_or(is_last) AS is_ongoing
FROM days
WHERE is_absent >= 1
GROUP BY tenant_code, api_year, student_id, school_id, breaks_so_far
HAVING count(*) >= 3
