-- uses: student_dimension, rules
WITH subgroups AS (
    SELECT
        tenant_code, api_year, student_id,
        unnest(['all_students', 'gender', 'grade_level', 'race_ethnicity', 'lep_code'])
            AS subgroup_category,
        unnest(['all_students', gender, grade_level, race_ethnicity, lep_code]) AS subgroup_value
    FROM student_dimension
)
SELECT
    subgroups.*,
    coalesce(c.cells[2], subgroup_category) AS category_display_name,
    coalesce(v.cells[3], subgroup_value) AS value_display_name
FROM subgroups
LEFT JOIN rules c
    ON c.rule_table = 'subgroup_category_display_names' AND c.cells[1] = subgroup_category
LEFT JOIN rules v
    ON v.rule_table = 'subgroup_value_display_names'
    AND v.cells[1] = subgroup_category AND v.cells[2] = subgroup_value
