-- uses: daily_attendance
WITH totals AS (
    SELECT
        tenant_code, api_year, student_id, school_id,
        count(*) AS days_enrolled,
        sum(is_absent::DECIMAL(18, 2)) AS absent,
        100 * (days_enrolled - absent) AS percent_days
    FROM daily_attendance
    GROUP BY tenant_code, api_year, student_id, school_id
),
bands(low, high, level_numeric, level_label, level_color) AS (
    VALUES
        (-1, 80, 4, '4 - Severe Chronic Absence', 'red'),
        (80, 90, 3, '3 - Moderate Chronic Absence', 'orange'),
        (90, 95, 2, '2 - At Risk Attendance', 'yellow'),
        (95, 101, 1, '1 - Satisfactory Attendance', 'green')
)
SELECT
    tenant_code, api_year, student_id, school_id, days_enrolled,
    absent::DOUBLE AS days_absent,
    percent_days::DOUBLE / days_enrolled AS attendance_rate,
    percent_days <= 90 * days_enrolled AND days_enrolled >= 20 AS is_chronic,
    level_numeric, level_label, level_color
FROM totals
LEFT JOIN bands ON percent_days > low * days_enrolled AND percent_days <= high * days_enrolled
