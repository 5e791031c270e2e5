-- uses: staged_students, staged_program_spells, rules
WITH programs AS (
    SELECT
        cells[1] AS program_name,
        cells[2] AS indicator_name,
        lower(cells[3]) = 'true' AS for_active,
        lower(cells[4]) = 'true' AS for_annual,
        lower(cells[5]) = 'true' AS for_ever
    FROM rules
    WHERE rule_table = 'student_programs' AND cells[2] IS NOT NULL
),
asked AS (
    SELECT
        tenant_code, api_year, student_id,
        make_date(api_year, 3, 1) AS check_date,
        unnest((SELECT list(programs) FROM programs), recursive := true)
    FROM staged_students
)
SELECT
    a.tenant_code, a.api_year, a.student_id, indicator_name,
    bool_or(coalesce(
        s.api_year = a.api_year
            AND check_date BETWEEN begin_date AND coalesce(end_date, 'infinity'),
        false
    )) FILTER (for_active) AS is_active,
    bool_or(coalesce(
        s.api_year = a.api_year AND begin_date <= make_date(a.api_year, 6, 30)
            AND coalesce(end_date, 'infinity') >= make_date(a.api_year - 1, 7, 1),
        false
    )) FILTER (for_annual) AS is_annual,
    bool_or(coalesce(
        s.api_year <= a.api_year AND begin_date <= check_date, false
    )) FILTER (for_ever) AS is_ever
FROM asked a
LEFT JOIN staged_program_spells s
    ON s.name = 'studentProgramAssociations' AND s.program_name = a.program_name
    AND s.tenant_code = a.tenant_code AND s.student_id = a.student_id
GROUP BY ALL
