-- uses: daily_attendance
SELECT
    tenant_code, api_year, student_id, school_id, excusal_status,
    sum(is_absent) AS days_absent,
    days_absent / sum(days_absent) OVER (PARTITION BY tenant_code, api_year, student_id, school_id)
        AS share_of_absence
FROM daily_attendance
WHERE is_absent > 0
GROUP BY tenant_code, api_year, student_id, school_id, excusal_status
