-- uses: staged_student_sections, staged_sections, staged_offerings, staged_courses
-- uses: staged_sessions, staged_staff_sections
WITH teachers AS (
    SELECT
        tenant_code, api_year, section_id,
        string_agg(staff_id, ',' ORDER BY staff_id) AS staff_ids,
        count(*) AS staff_count
    FROM staged_staff_sections
    GROUP BY ALL
)
SELECT
    tenant_code, api_year, student_id, section_id, begin_date, end_date, school_id, session_name,
    session_begin, session_end, course_code, course_title, staff_ids,
    coalesce(staff_count, 0) AS staff_count
FROM staged_student_sections
LEFT JOIN staged_sections USING (tenant_code, api_year, section_id)
LEFT JOIN staged_offerings USING (tenant_code, api_year, local_code, school_id, session_name)
LEFT JOIN staged_courses USING (tenant_code, api_year, course_code)
LEFT JOIN staged_sessions USING (tenant_code, api_year, school_id, session_name)
LEFT JOIN teachers USING (tenant_code, api_year, section_id)
