-- uses: current_outcomes
SELECT
    tenant_code, api_year, pulled,
    doc ->> '$.incidentIdentifier' AS incident_id,
    TRY_CAST(doc ->> '$.schoolReference.schoolId' AS BIGINT) AS school_id,
    TRY_CAST(doc ->> '$.incidentDate' AS DATE) AS incident_date
FROM current_outcomes
WHERE name = 'disciplineIncidents'
    AND incident_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tenant_code, api_year, incident_id
    ORDER BY pulled DESC
) = 1
