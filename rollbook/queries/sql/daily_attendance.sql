-- uses: valid_enrollments, school_days, classify_attendance
WITH days AS (
    SELECT DISTINCT tenant_code, api_year, student_id, school_id, calendar_date
    FROM valid_enrollments JOIN school_days USING (tenant_code, api_year, school_id)
    WHERE is_school_day AND calendar_date BETWEEN entry_date AND coalesce(exit_date, calendar_date)
),
winners AS (
    SELECT *, event_date AS calendar_date
    FROM classify_attendance
    QUALIFY row_number() OVER (
        PARTITION BY tenant_code, api_year, student_id, school_id, event_date
        ORDER BY is_absent DESC, attendance_code DESC, namespace DESC
    ) = 1
)
SELECT
    days.*,
    coalesce(attendance_code, 'In Attendance') AS attendance_code,
    coalesce(is_absent, 0) AS is_absent,
    excusal_status,
    event_date IS NULL AS is_generated
FROM days LEFT JOIN winners USING (tenant_code, api_year, student_id, school_id, calendar_date)
