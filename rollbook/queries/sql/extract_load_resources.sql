-- uses: endpoint_tables
WITH marks AS (
    SELECT tenant_code, api_year, name, is_delete, max(max_version) AS previous_version
    FROM load_log
    WHERE status = 'success'
    GROUP BY ALL
)
SELECT
    tenant_code, api_year, name, is_delete,
    if(is_delete, '_deletes', table_name) AS target_table,
    previous_version,
    count(*) AS rows_loaded,
    min(change_version) AS min_version,
    max(change_version) AS max_version
FROM api_changes
JOIN endpoint_tables USING (name)
LEFT JOIN marks USING (tenant_code, api_year, name, is_delete)
WHERE enabled AND NOT contains(name, 'Descriptor') AND (fetch_deletes OR NOT is_delete)
    AND (previous_version IS NULL OR change_version > previous_version)
GROUP BY ALL
