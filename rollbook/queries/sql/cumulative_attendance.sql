-- uses: daily_attendance
WITH running AS (
    SELECT
        *,
        count(*) OVER so_far AS days_enrolled,
        sum(is_absent::DECIMAL(18, 2)) OVER so_far AS absent
    FROM daily_attendance
    WINDOW so_far AS (
        PARTITION BY tenant_code, api_year, student_id, school_id ORDER BY calendar_date
    )
)
SELECT
    tenant_code, api_year, student_id, school_id, calendar_date, days_enrolled,
    absent::DOUBLE AS days_absent,
    (100 * (days_enrolled - absent))::DOUBLE / days_enrolled AS attendance_rate,
    10 * absent >= days_enrolled AND days_enrolled >= 20 AS is_chronic
FROM running
