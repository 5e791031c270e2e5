-- uses: staged_student_sections, staged_students, staged_sections
SELECT
    tenant_code, api_year, student_id, section_id, begin_date,
    student.student_id IS NOT NULL AS student_found,
    section.section_id IS NOT NULL AS section_found,
    md5(to_json([tenant_code, api_year::VARCHAR, student_id])) AS k_student,
    md5(to_json([tenant_code, api_year::VARCHAR, section_id])) AS k_section,
    md5(to_json([
        tenant_code, api_year::VARCHAR, student_id, section_id, begin_date::VARCHAR
    ])) AS k_student_section
FROM staged_student_sections
LEFT JOIN staged_students student USING (tenant_code, api_year, student_id)
LEFT JOIN staged_sections section USING (tenant_code, api_year, section_id)
