-- uses: staged_enrollments, staged_school_events, staged_section_events, staged_grades
-- uses: staged_student_sections, staged_students, staged_schools, staged_sections
WITH used(tenant_code, api_year, name, target, missing_id) AS (
    SELECT tenant_code, api_year, 'studentSchoolAssociations', 'students', student_id
    FROM staged_enrollments
    UNION ALL
    SELECT tenant_code, api_year, 'studentSchoolAttendanceEvents', 'students', student_id
    FROM staged_school_events
    UNION ALL
    SELECT tenant_code, api_year, 'grades', 'students', student_id FROM staged_grades
    UNION ALL
    SELECT tenant_code, api_year, 'studentSchoolAssociations', 'schools', school_id::VARCHAR
    FROM staged_enrollments
    UNION ALL
    SELECT tenant_code, api_year, 'sections', 'schools', school_id::VARCHAR FROM staged_sections
    UNION ALL
    SELECT tenant_code, api_year, 'studentSectionAssociations', 'sections', section_id
    FROM staged_student_sections
    UNION ALL
    SELECT tenant_code, api_year, 'studentSectionAttendanceEvents', 'sections', section_id
    FROM staged_section_events
    UNION ALL
    SELECT tenant_code, api_year, 'grades', 'sections', section_id FROM staged_grades
),
known(tenant_code, api_year, target, missing_id) AS (
    SELECT tenant_code, api_year, 'students', student_id FROM staged_students
    UNION ALL SELECT tenant_code, api_year, 'schools', school_id::VARCHAR FROM staged_schools
    UNION ALL SELECT tenant_code, api_year, 'sections', section_id FROM staged_sections
)
SELECT *, count(*) AS orphan_records
FROM used ANTI JOIN known USING (tenant_code, api_year, target, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
