-- uses: current_teaching
SELECT
    tenant_code, api_year, pulled,
    doc ->> '$.localCourseCode' AS local_code,
    TRY_CAST(doc ->> '$.schoolReference.schoolId' AS BIGINT) AS school_id,
    doc ->> '$.sessionName' AS session_name,
    doc ->> '$.courseReference.courseCode' AS course_code
FROM current_teaching
WHERE name = 'courseOfferings'
    AND local_code IS NOT NULL AND school_id IS NOT NULL
    AND session_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tenant_code, api_year, local_code, school_id, session_name
    ORDER BY pulled DESC
) = 1
