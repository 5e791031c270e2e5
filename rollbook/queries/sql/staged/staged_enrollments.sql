-- uses: current_students
SELECT
    tenant_code, api_year, pulled,
    doc ->> '$.studentReference.studentUniqueId' AS student_id,
    TRY_CAST(doc ->> '$.schoolReference.schoolId' AS BIGINT) AS school_id,
    TRY_CAST(doc ->> '$.entryDate' AS DATE) AS entry_date,
    TRY_CAST(doc ->> '$.exitWithdrawDate' AS DATE) AS exit_date,
    doc ->> '$.exitWithdrawTypeDescriptor' AS exit_type,
    doc ->> '$.entryGradeLevelDescriptor' AS grade,
    doc ->> '$.graduationPlanName' AS plan_name,
    doc -> '$._ext' AS extension
FROM current_students
WHERE name = 'studentSchoolAssociations'
    AND student_id IS NOT NULL AND school_id IS NOT NULL
    AND entry_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tenant_code, api_year, student_id, school_id, entry_date
    ORDER BY pulled DESC
) = 1
