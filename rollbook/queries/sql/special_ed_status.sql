-- uses: staged_students, staged_program_spells
WITH spells AS (
    SELECT
        *,
        make_date(api_year, 3, 1) AS check_date,
        make_date(api_year - 1, 7, 1) AS first_day,
        make_date(api_year, 6, 30) AS last_day,
        coalesce(end_date, 'infinity') AS ends,
        coalesce(iep_end, 'infinity') AS iep_ends,
        program_name != 'Speech Only' AS has_iep
    FROM staged_program_spells
    WHERE name = 'studentSpecialEducationProgramAssociations'
)
SELECT
    tenant_code, api_year, student_id,
    count(*) FILTER (check_date BETWEEN begin_date AND ends) > 0 AS is_active,
    count(*) FILTER (begin_date <= last_day AND ends >= first_day) > 0 AS is_annual,
    count(*) FILTER (has_iep AND check_date BETWEEN iep_begin AND iep_ends) > 0 AS is_iep_active,
    count(*) FILTER (has_iep AND iep_begin <= last_day AND iep_ends >= first_day) > 0
        AS is_iep_annual
FROM staged_students LEFT JOIN spells USING (tenant_code, api_year, student_id)
GROUP BY ALL
