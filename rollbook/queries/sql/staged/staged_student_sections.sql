-- uses: current_teaching
SELECT
    tenant_code, api_year, pulled,
    doc ->> '$.studentReference.studentUniqueId' AS student_id,
    doc ->> '$.sectionReference.sectionIdentifier' AS section_id,
    TRY_CAST(doc ->> '$.beginDate' AS DATE) AS begin_date,
    TRY_CAST(doc ->> '$.endDate' AS DATE) AS end_date
FROM current_teaching
WHERE name = 'studentSectionAssociations'
    AND student_id IS NOT NULL AND section_id IS NOT NULL
    AND begin_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tenant_code, api_year, student_id, section_id, begin_date
    ORDER BY pulled DESC
) = 1
