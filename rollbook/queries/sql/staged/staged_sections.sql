-- uses: current_teaching
SELECT
    tenant_code, api_year, pulled,
    doc ->> '$.sectionIdentifier' AS section_id,
    doc ->> '$.localCourseCode' AS local_code,
    TRY_CAST(doc ->> '$.schoolReference.schoolId' AS BIGINT) AS school_id,
    doc ->> '$.sessionName' AS session_name
FROM current_teaching
WHERE name = 'sections'
    AND section_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tenant_code, api_year, section_id
    ORDER BY pulled DESC
) = 1
