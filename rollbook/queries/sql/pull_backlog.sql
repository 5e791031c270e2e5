WITH marks AS (
    SELECT tenant_code, api_year, name, is_delete, max(max_version) AS previous_version
    FROM load_log
    WHERE status = 'success'
    GROUP BY ALL
)
SELECT
    tenant_code, api_year, name, is_delete, previous_version,
    count(*) AS waiting_changes,
    min(changed_at) AS waiting_since,
    coalesce(
        enabled AND (fetch_deletes OR NOT is_delete) AND NOT contains(name, 'Descriptor'), false
    ) AS is_pulled
FROM api_changes
LEFT JOIN marks USING (tenant_code, api_year, name, is_delete)
LEFT JOIN endpoints USING (name)
WHERE coalesce(change_version > previous_version, true)
GROUP BY ALL
