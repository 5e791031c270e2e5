-- uses: latest_enrollments, chronic_absence, classify_actions, gpa_summary
SELECT
    tenant_code, api_year, student_id,
    coalesce(chronic, false) AS attendance_flag,
    coalesce(excluded, false) AS behavior_flag,
    coalesce(dorf_count >= 2, false) AS course_flag,
    attendance_flag::INTEGER + behavior_flag::INTEGER + course_flag::INTEGER AS flag_count
FROM latest_enrollments
LEFT JOIN (
    SELECT tenant_code, api_year, student_id, bool_or(is_chronic) AS chronic
    FROM chronic_absence
    GROUP BY ALL
) USING (tenant_code, api_year, student_id)
LEFT JOIN (
    SELECT tenant_code, api_year, student_id, bool_or(is_oss OR is_exp) AS excluded
    FROM classify_actions
    GROUP BY ALL
) USING (tenant_code, api_year, student_id)
LEFT JOIN gpa_summary USING (tenant_code, api_year, student_id)
