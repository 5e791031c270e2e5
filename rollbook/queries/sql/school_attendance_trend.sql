-- uses: daily_attendance
WITH days AS (
    SELECT
        tenant_code, api_year, school_id, calendar_date,
        count(*) AS students_enrolled,
        sum(is_absent) AS absences
    FROM daily_attendance
    GROUP BY ALL
)
SELECT
    *,
    100 * (students_enrolled - absences) / students_enrolled AS attendance_rate,
    100 * sum(students_enrolled - absences) OVER (by_date ROWS 9 PRECEDING)
        / sum(students_enrolled) OVER (by_date ROWS 9 PRECEDING) AS rolling_rate,
    avg(students_enrolled - absences) OVER by_date AS average_daily_attendance
FROM days
WINDOW by_date AS (PARTITION BY tenant_code, api_year, school_id ORDER BY calendar_date)
