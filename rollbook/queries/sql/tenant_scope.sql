-- uses: rules
SELECT tenant_code, api_year, name, filename, file_row_number
FROM raw_attendance
WHERE tenant_code IN (
    SELECT cells[2] FROM rules WHERE rule_table = 'tenant_grants' AND cells[1] = 'regional_analyst'
)
