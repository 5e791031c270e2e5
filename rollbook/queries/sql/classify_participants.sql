-- uses: staged_participants, staged_incidents
WITH coded AS (
    SELECT *, list_distinct([regexp_replace(d, '^uri://[^#]*#', '') FOR d IN roles]) AS codes
    FROM staged_participants
)
SELECT
    tenant_code, api_year, student_id, incident_id,
    len(codes)::INTEGER AS role_count,
    if(len(codes) = 0, NULL, NOT list_has_all(['Victim', 'Witness', 'Reporter'], codes))
        AS is_offender,
    school_id, incident_date
FROM coded LEFT JOIN staged_incidents USING (tenant_code, api_year, incident_id)
