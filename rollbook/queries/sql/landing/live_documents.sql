-- Each record's last change at the source, unless that is a delete.
SELECT tenant_code, api_year, name, TRY_CAST(v AS JSON) ->> '$.id' AS record_id, change_version, v
FROM api_changes
WHERE json_type(TRY_CAST(v AS JSON), '$.id') = 'VARCHAR'
QUALIFY NOT is_delete AND row_number() OVER (
    PARTITION BY tenant_code, api_year, name, record_id ORDER BY change_version DESC
) = 1
