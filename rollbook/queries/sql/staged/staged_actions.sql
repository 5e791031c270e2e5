-- uses: current_outcomes
SELECT
    tenant_code, api_year, pulled,
    doc ->> '$.disciplineActionIdentifier' AS action_id,
    doc ->> '$.studentReference.studentUniqueId' AS student_id,
    TRY_CAST(doc ->> '$.schoolReference.schoolId' AS BIGINT) AS school_id,
    doc ->> '$.incidentReference.incidentIdentifier' AS incident_id,
    TRY_CAST(doc ->> '$.disciplineDate' AS DATE) AS discipline_date,
    list_filter(doc ->> '$.disciplines[*]', lambda d: d IS NOT NULL) AS disciplines
FROM current_outcomes
WHERE name = 'disciplineActions'
    AND action_id IS NOT NULL AND student_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tenant_code, api_year, action_id, student_id
    ORDER BY pulled DESC
) = 1
