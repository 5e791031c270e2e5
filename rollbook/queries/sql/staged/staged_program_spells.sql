-- uses: current_students
SELECT
    tenant_code, api_year, name, pulled,
    doc ->> '$.studentReference.studentUniqueId' AS student_id,
    doc ->> '$.programName' AS program_name,
    TRY_CAST(doc ->> '$.beginDate' AS DATE) AS begin_date,
    TRY_CAST(doc ->> '$.endDate' AS DATE) AS end_date,
    TRY_CAST(doc ->> '$.iepBeginDate' AS DATE) AS iep_begin,
    TRY_CAST(doc ->> '$.iepEndDate' AS DATE) AS iep_end
FROM current_students
WHERE name LIKE 'student%ProgramAssociations'
    AND student_id IS NOT NULL AND program_name IS NOT NULL
    AND begin_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tenant_code, api_year, name, student_id, program_name, begin_date
    ORDER BY pulled DESC
) = 1
