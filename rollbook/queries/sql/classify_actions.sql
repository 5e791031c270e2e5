-- uses: staged_actions, rules
WITH measures AS (
    SELECT DISTINCT
        tenant_code, api_year, student_id, action_id,
        regexp_replace(unnest(disciplines), '^uri://[^#]*#', '') AS discipline_action,
        school_id, incident_id, discipline_date
    FROM staged_actions
)
SELECT
    measures.*,
    cells IS NOT NULL AS is_mapped,
    TRY_CAST(cells[2] AS INTEGER) AS severity_order,
    coalesce(lower(cells[3]) = 'true', false) AS is_oss,
    coalesce(lower(cells[4]) = 'true', false) AS is_iss,
    coalesce(lower(cells[5]) = 'true', false) AS is_exp,
    coalesce(lower(cells[6]) = 'true', false) AS is_minor
FROM measures LEFT JOIN rules ON rule_table = 'discipline_actions' AND cells[1] = discipline_action
