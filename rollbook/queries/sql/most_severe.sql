-- uses: classify_actions, staged_participants, rules
WITH behaviors AS (
    SELECT *, regexp_replace(unnest(behaviors), '^uri://[^#]*#', '') AS code
    FROM staged_participants
),
candidates(tenant_code, api_year, student_id, incident_id, kind, code, severity_order) AS (
    SELECT
        tenant_code, api_year, student_id, incident_id, 'action', discipline_action, severity_order
    FROM classify_actions
    WHERE incident_id IS NOT NULL
    UNION
    SELECT
        tenant_code, api_year, student_id, incident_id, 'behavior', code,
        TRY_CAST(cells[2] AS INTEGER)
    FROM behaviors LEFT JOIN rules ON rule_table = 'discipline_behaviors' AND cells[1] = code
)
SELECT *, count(*) OVER contest AS candidate_count
FROM candidates
WINDOW contest AS (PARTITION BY tenant_code, api_year, student_id, incident_id, kind)
QUALIFY row_number() OVER (contest ORDER BY severity_order DESC NULLS LAST, code) = 1
