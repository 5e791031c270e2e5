-- uses: staged_staff_sections, staged_student_sections
WITH rosters AS (
    SELECT tenant_code, api_year, section_id, list(DISTINCT student_id) AS roster
    FROM staged_student_sections
    GROUP BY ALL
),
taught AS (
    SELECT
        tenant_code, api_year, staff_id,
        coalesce(roster, []) AS roster,
        count(*) OVER (PARTITION BY tenant_code, api_year, section_id) AS teachers
    FROM staged_staff_sections LEFT JOIN rosters USING (tenant_code, api_year, section_id)
)
SELECT
    tenant_code, api_year, staff_id,
    count(*) AS sections,
    count(*) FILTER (teachers > 1) AS cotaught_sections,
    sum(len(roster))::BIGINT AS seats,
    max(len(roster)) AS largest_section,
    list_unique(flatten(list(roster)))::BIGINT AS students
FROM taught
GROUP BY ALL
