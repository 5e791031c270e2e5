-- uses: project_students, profiles, race_ethnicity, characteristic_flags, pivot_identifiers
-- uses: student_indicators, special_ed_status, program_flags, latest_enrollments
SELECT
    tenant_code, api_year, student_id, first_name, last_name, birth_date,
    regexp_replace(sex, '^uri://[^#]*#', '') AS gender,
    regexp_replace(lep, '^uri://[^#]*#', '') AS lep_code,
    coalesce(race.race_ethnicity, 'Unknown') AS race_ethnicity,
    coalesce(is_economic_disadvantaged, false) AS is_economic_disadvantaged,
    coalesce(is_foster, false) AS is_foster,
    coalesce(is_homeless, false) AS is_homeless,
    state_student_id, has_home_internet,
    special_ed.is_active AS is_special_ed_active,
    gifted.is_active AS is_gifted_active,
    school_id, grade_level
FROM project_students
LEFT JOIN profiles USING (tenant_code, api_year, student_id)
LEFT JOIN race_ethnicity race USING (tenant_code, api_year, student_id)
LEFT JOIN characteristic_flags USING (tenant_code, api_year, student_id)
LEFT JOIN (SELECT *, entity_id AS student_id FROM pivot_identifiers WHERE entity = 'student')
    USING (tenant_code, api_year, student_id)
LEFT JOIN student_indicators USING (tenant_code, api_year, student_id)
LEFT JOIN special_ed_status special_ed USING (tenant_code, api_year, student_id)
LEFT JOIN (SELECT * FROM program_flags WHERE indicator_name = 'gifted') gifted
    USING (tenant_code, api_year, student_id)
LEFT JOIN latest_enrollments USING (tenant_code, api_year, student_id)
