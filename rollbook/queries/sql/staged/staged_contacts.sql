-- uses: current_students
SELECT
    tenant_code, api_year, pulled,
    doc ->> '$.contactUniqueId' AS contact_id,
    doc ->> '$.firstName' AS first_name,
    doc ->> '$.lastSurname' AS last_name,
    doc -> '$.electronicMails[*]' AS emails,
    doc -> '$.telephones[*]' AS phones
FROM current_students
WHERE name = 'contacts'
    AND contact_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tenant_code, api_year, contact_id
    ORDER BY pulled DESC
) = 1
