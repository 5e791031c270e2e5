-- uses: staged_student_sections, staged_sections, school_days, weighed_events
WITH days AS (
    SELECT DISTINCT tenant_code, api_year, student_id, section_id, calendar_date, school_id
    FROM staged_student_sections
    JOIN staged_sections USING (tenant_code, api_year, section_id)
    JOIN school_days USING (tenant_code, api_year, school_id)
    WHERE is_school_day AND calendar_date BETWEEN begin_date AND coalesce(end_date, calendar_date)
),
winners AS (
    SELECT *, event_date AS calendar_date
    FROM weighed_events
    WHERE section_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY tenant_code, api_year, student_id, section_id, event_date
        ORDER BY weight DESC, attendance_code DESC
    ) = 1
)
SELECT
    days.*,
    coalesce(attendance_code, 'In Attendance') AS attendance_code,
    coalesce(weight, 0)::DOUBLE AS is_absent,
    event_date IS NULL AS is_generated
FROM days LEFT JOIN winners USING (tenant_code, api_year, student_id, section_id, calendar_date)
