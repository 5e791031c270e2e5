-- uses: current_teaching
SELECT
    tenant_code, api_year, pulled,
    doc ->> '$.staffUniqueId' AS staff_id,
    doc ->> '$.lastSurname' AS last_name,
    doc -> '$.identificationCodes[*]' AS identifiers
FROM current_teaching
WHERE name = 'staffs'
    AND staff_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tenant_code, api_year, staff_id
    ORDER BY pulled DESC
) = 1
