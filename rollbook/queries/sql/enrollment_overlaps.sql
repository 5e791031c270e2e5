-- uses: valid_enrollments
SELECT
    tenant_code, api_year, student_id,
    a.school_id AS first_school_id,
    a.entry_date AS first_entry_date,
    b.school_id AS second_school_id,
    b.entry_date AS second_entry_date,
    least(a.exit_date, b.exit_date) AS overlap_end,
    (overlap_end - b.entry_date + 1)::INTEGER AS overlap_days
FROM valid_enrollments a JOIN valid_enrollments b USING (tenant_code, api_year, student_id)
WHERE (a.entry_date, a.school_id) < (b.entry_date, b.school_id)
    AND b.entry_date <= coalesce(overlap_end, 'infinity')
