-- uses: staged_enrollments
SELECT
    tenant_code, api_year, student_id, school_id, entry_date, exit_date,
    regexp_replace(exit_type, '^uri://[^#]*#', '') AS withdraw_code,
    regexp_replace(grade, '^uri://[^#]*#', '') AS grade_level
FROM staged_enrollments
WHERE coalesce(withdraw_code, '') NOT IN ('No show', 'Invalid enrollment')
