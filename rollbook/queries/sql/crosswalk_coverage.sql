-- uses: staged_school_events, staged_section_events, staged_enrollments, staged_actions, rules
WITH descriptors AS (
    SELECT tenant_code, api_year, 'attendance_events' AS rule_table, descriptor AS d
    FROM staged_school_events
    UNION ALL
    SELECT tenant_code, api_year, 'attendance_events', descriptor FROM staged_section_events
    UNION ALL
    SELECT tenant_code, api_year, 'grade_levels', grade FROM staged_enrollments
    UNION ALL
    SELECT tenant_code, api_year, 'discipline_actions', unnest(disciplines) FROM staged_actions
),
counts AS (
    SELECT
        tenant_code, api_year, rule_table,
        coalesce(nullif(regexp_extract(d, '^(uri://[^/]+/).*#', 1), ''), 'uri://core.example/')
            AS namespace,
        regexp_replace(d, '^uri://[^#]*#', '') AS code,
        count(*) AS uses
    FROM descriptors
    WHERE d IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    EXISTS (
        SELECT 1 FROM rules r
        WHERE r.rule_table = c.rule_table AND if(
            c.rule_table = 'attendance_events',
            cells[1] = namespace AND cells[2] = code,
            cells[1] = code
        )
    ) AS is_mapped
FROM counts c
