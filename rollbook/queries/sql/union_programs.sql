-- uses: staged_program_spells
WITH families(word, program_family) AS (
    VALUES
        ('SpecialEducation', 'special_ed'),
        ('Homeless', 'homeless'),
        ('LanguageInstruction', 'language_instruction'),
        ('TitleIPartA', 'title_i'),
        ('MigrantEducation', 'migrant_education'),
        ('CTE', 'cte'),
        ('SchoolFoodService', 'food_service')
)
SELECT
    tenant_code, api_year, student_id, program_family, program_name, begin_date, end_date,
    make_date(api_year, 3, 1) BETWEEN begin_date AND coalesce(end_date, 'infinity') AS is_active,
    begin_date <= make_date(api_year, 6, 30)
        AND coalesce(end_date, 'infinity') >= make_date(api_year - 1, 7, 1) AS is_annual
FROM staged_program_spells JOIN families ON name = 'student' || word || 'ProgramAssociations'
