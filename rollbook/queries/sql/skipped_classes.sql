-- uses: section_attendance, daily_attendance
SELECT
    tenant_code, api_year, student_id, section_id,
    count(*) AS present_days,
    count(*) FILTER (class.is_absent > 0) AS skipped_days,
    min(calendar_date) FILTER (class.is_absent > 0) AS first_skipped,
    max(calendar_date) FILTER (class.is_absent > 0) AS last_skipped
FROM section_attendance class
JOIN daily_attendance school USING (tenant_code, api_year, student_id, school_id, calendar_date)
WHERE school.is_absent = 0
GROUP BY ALL
HAVING skipped_days > 0
