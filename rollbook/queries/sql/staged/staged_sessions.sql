-- uses: current_organizations
SELECT
    tenant_code, api_year, pulled,
    TRY_CAST(doc ->> '$.schoolReference.schoolId' AS BIGINT) AS school_id,
    doc ->> '$.sessionName' AS session_name,
    TRY_CAST(doc ->> '$.beginDate' AS DATE) AS session_begin,
    TRY_CAST(doc ->> '$.endDate' AS DATE) AS session_end
FROM current_organizations
WHERE name = 'sessions'
    AND school_id IS NOT NULL AND session_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tenant_code, api_year, school_id, session_name
    ORDER BY pulled DESC
) = 1
