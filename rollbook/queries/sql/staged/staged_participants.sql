-- uses: current_outcomes
SELECT
    tenant_code, api_year, pulled,
    doc ->> '$.studentReference.studentUniqueId' AS student_id,
    doc ->> '$.incidentReference.incidentIdentifier' AS incident_id,
    list_filter(doc ->> '$.roles[*]', lambda d: d IS NOT NULL) AS roles,
    list_filter(doc ->> '$.behaviors[*]', lambda d: d IS NOT NULL) AS behaviors
FROM current_outcomes
WHERE name = 'studentDisciplineIncidentAssociations'
    AND student_id IS NOT NULL AND incident_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tenant_code, api_year, student_id, incident_id
    ORDER BY pulled DESC
) = 1
