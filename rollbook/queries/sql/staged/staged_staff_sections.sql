-- uses: current_teaching
SELECT
    tenant_code, api_year, pulled,
    doc ->> '$.staffReference.staffUniqueId' AS staff_id,
    doc ->> '$.sectionReference.sectionIdentifier' AS section_id
FROM current_teaching
WHERE name = 'staffSectionAssociations'
    AND staff_id IS NOT NULL AND section_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tenant_code, api_year, staff_id, section_id
    ORDER BY pulled DESC
) = 1
