-- Every line of a known rule file with its cells and status. A layout has a letter per cell:
-- k for a key, t for text, i for a whole number, d for a decimal and b for a boolean.
WITH layouts(rule_table, layout) AS (
    VALUES
        ('attendance_events', 'kkdt'),
        ('calendar_events', 'kkb'),
        ('grade_levels', 'ki'),
        ('student_characteristics', 'kt'),
        ('course_level_characteristics', 'kt'),
        ('discipline_actions', 'kibbbb'),
        ('discipline_behaviors', 'ki'),
        ('id_types_student', 'kt'),
        ('id_types_staff', 'kt'),
        ('id_types_ed_org', 'kt'),
        ('id_types_course', 'kt'),
        ('network_association_types', 'ktt'),
        ('parent_email_types', 'kt'),
        ('parent_phone_number_types', 'kt'),
        ('student_indicators', 'ktt'),
        ('student_programs', 'ktbbb'),
        ('subgroup_category_display_names', 'kt'),
        ('subgroup_value_display_names', 'kkt'),
        ('assessment_scores', 'kkkt'),
        ('objective_assessment_scores', 'kkkkt'),
        ('student_assessment_subject', 'kkkkt'),
        ('tenant_grants', 'kk'),
        ('retired_codes', 'k')
),
split AS (
    SELECT
        *,
        length(layout) - length(replace(layout, 'k', '')) AS key_count,
        [
            nullif(nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), ''), 'null')
            FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS cells
    FROM rule_lines JOIN layouts USING (rule_table)
    WHERE line_number > 1
),
judged AS (
    SELECT
        *,
        CASE
            WHEN trim(line) = '' THEN 'blank'
            WHEN len(cells) != length(layout) THEN 'bad_shape'
            WHEN list_bool_or(list_transform(cells, lambda cell, i: NOT regexp_full_match(
                cell,
                CASE layout[i]
                    WHEN 'i' THEN '[+-]?[0-9]+'
                    WHEN 'd' THEN '[+-]?[0-9]+(\.[0-9]{1,2})?'
                    WHEN 'b' THEN '(?i)true|false'
                    ELSE '(?s).*'
                END
            ))) THEN 'bad_value'
            WHEN list_count(cells[:key_count]) < key_count THEN 'no_key'
        END AS fault
    FROM split
)
SELECT
    rule_table, line_number, cells, key_count,
    coalesce(fault, if(
        line_number = min(line_number) OVER (PARTITION BY rule_table, fault, cells[:key_count]),
        'loaded',
        'duplicate_key'
    )) AS status
FROM judged
