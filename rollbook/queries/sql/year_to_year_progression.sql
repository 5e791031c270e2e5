-- uses: valid_enrollments, latest_enrollments, rules
WITH first_next_year AS (
    SELECT tenant_code, e.api_year - 1 AS api_year, student_id, school_id, grade_level
    FROM valid_enrollments e
    QUALIFY row_number() OVER (
        PARTITION BY tenant_code, e.api_year, student_id ORDER BY entry_date, school_id
    ) = 1
),
levels AS (
    SELECT cells[1] AS level, TRY_CAST(cells[2] AS INTEGER) AS number
    FROM rules
    WHERE rule_table = 'grade_levels'
)
SELECT
    tenant_code, api_year, student_id, this.school_id, this.grade_level,
    later.school_id AS next_school_id,
    later.grade_level AS next_grade_level,
    CASE
        WHEN later.school_id IS NULL THEN 'left'
        WHEN was.number IS NULL OR became.number IS NULL THEN 'unknown'
        WHEN became.number > was.number THEN 'promoted'
        WHEN became.number = was.number THEN 'retained'
        ELSE 'moved_down'
    END AS outcome
FROM (SELECT * FROM latest_enrollments SEMI JOIN first_next_year USING (tenant_code, api_year)) this
LEFT JOIN first_next_year later USING (tenant_code, api_year, student_id)
LEFT JOIN levels was ON was.level = this.grade_level
LEFT JOIN levels became ON became.level = later.grade_level
