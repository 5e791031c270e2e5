-- uses: current_students
SELECT
    tenant_code, api_year, pulled,
    doc ->> '$.studentReference.studentUniqueId' AS student_id,
    doc ->> '$.contactUniqueId' AS contact_id,
    doc ->> '$.relationDescriptor' AS relation,
    TRY_CAST(doc ->> '$.primaryContactStatus' AS BOOLEAN) AS is_primary,
    TRY_CAST(doc ->> '$.livesWith' AS BOOLEAN) AS lives_with
FROM current_students
WHERE name = 'studentContactAssociations'
    AND student_id IS NOT NULL AND contact_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tenant_code, api_year, student_id, contact_id
    ORDER BY pulled DESC
) = 1
