-- School events, which have a school_id, and section events, which have a section_id.
-- uses: staged_school_events, staged_section_events, rules
WITH split AS (
    SELECT
        *,
        coalesce(
            nullif(regexp_extract(descriptor, '^(uri://[^/]+/).*#', 1), ''), 'uri://core.example/'
        ) AS namespace,
        regexp_replace(descriptor, '^uri://[^#]*#', '') AS attendance_code
    FROM (SELECT * FROM staged_school_events UNION ALL BY NAME SELECT * FROM staged_section_events)
)
SELECT
    split.*,
    cells IS NOT NULL AS is_mapped,
    coalesce(TRY_CAST(cells[3] AS DECIMAL(18, 2)), 0) AS weight,
    cells[4] AS excusal_status
FROM split
LEFT JOIN rules
    ON rule_table = 'attendance_events' AND cells[1] = namespace AND cells[2] = attendance_code
