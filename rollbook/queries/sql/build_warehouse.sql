-- uses: valid_enrollments, school_days, org_hierarchy, student_dimension, section_roster
-- uses: daily_attendance, chronic_absence, grade_points, union_programs, classify_actions
WITH written(model, tenant_code, api_year, layer) AS (
    SELECT 'valid_enrollments', tenant_code, api_year, 'build' FROM valid_enrollments
    UNION ALL SELECT 'school_days', tenant_code, api_year, 'build' FROM school_days
    UNION ALL SELECT 'org_hierarchy', tenant_code, api_year, 'wh' FROM org_hierarchy
    UNION ALL SELECT 'student_dimension', tenant_code, api_year, 'wh' FROM student_dimension
    UNION ALL SELECT 'section_roster', tenant_code, api_year, 'wh' FROM section_roster
    UNION ALL SELECT 'daily_attendance', tenant_code, api_year, 'wh' FROM daily_attendance
    UNION ALL SELECT 'chronic_absence', tenant_code, api_year, 'wh' FROM chronic_absence
    UNION ALL SELECT 'grade_points', tenant_code, api_year, 'wh' FROM grade_points
    UNION ALL SELECT 'union_programs', tenant_code, api_year, 'wh' FROM union_programs
    UNION ALL SELECT 'classify_actions', tenant_code, api_year, 'wh' FROM classify_actions
)
SELECT *, count(*) AS row_count FROM written GROUP BY ALL
