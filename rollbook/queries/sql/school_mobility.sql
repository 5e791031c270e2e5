-- uses: valid_enrollments, school_days
WITH terms AS (
    SELECT
        tenant_code, api_year, school_id,
        min(calendar_date) AS first_day,
        max(calendar_date) AS last_day,
        count(*) AS days_open
    FROM school_days
    WHERE is_school_day
    GROUP BY ALL
),
covered AS (
    SELECT
        tenant_code, api_year, school_id, student_id,
        count(DISTINCT calendar_date) AS days_enrolled
    FROM valid_enrollments JOIN school_days USING (tenant_code, api_year, school_id)
    WHERE is_school_day AND calendar_date BETWEEN entry_date AND coalesce(exit_date, 'infinity')
    GROUP BY ALL
),
stays AS (
    SELECT
        tenant_code, api_year, school_id, student_id, days_open,
        min(entry_date) > min(first_day) AS came_late,
        max(coalesce(exit_date, 'infinity')) < min(last_day) AS left_early
    FROM valid_enrollments JOIN terms USING (tenant_code, api_year, school_id)
    WHERE entry_date <= last_day
        AND (exit_date IS NULL OR exit_date >= first_day AND exit_date >= entry_date)
    GROUP BY ALL
)
SELECT
    tenant_code, api_year, school_id,
    count(*) AS students,
    count(*) FILTER (came_late) AS late_arrivals,
    count(*) FILTER (left_early) AS early_leavers,
    avg(if(days_enrolled = days_open, 1, 0)) AS stability_rate
FROM stays LEFT JOIN covered USING (tenant_code, api_year, school_id, student_id)
GROUP BY ALL
