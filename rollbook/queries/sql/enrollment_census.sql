-- uses: valid_enrollments, rules
WITH counts AS (
    SELECT
        tenant_code, api_year, school_id, grade_level,
        TRY_CAST(cells[2] AS INTEGER) AS grade_number,
        count(DISTINCT student_id) AS students
    FROM valid_enrollments LEFT JOIN rules ON rule_table = 'grade_levels' AND cells[1] = grade_level
    WHERE make_date(api_year - 1, 10, 1) BETWEEN entry_date AND coalesce(exit_date, 'infinity')
    GROUP BY ALL
)
SELECT
    tenant_code, api_year, school_id,
    row_number() OVER (
        PARTITION BY tenant_code, api_year, school_id
        ORDER BY grade_number NULLS LAST, grade_level NULLS LAST
    )::INTEGER AS sort_position,
    grade_level, grade_number, students
FROM counts
