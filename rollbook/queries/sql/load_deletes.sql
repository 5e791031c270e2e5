-- uses: landed_lines
SELECT
    tenant_code, api_year, name, record_id,
    count(*) AS tombstones,
    min(pull_timestamp) AS first_deleted_at,
    max(pull_timestamp) AS last_deleted_at
FROM landed_lines
WHERE is_delete AND loads AND record_id IS NOT NULL
GROUP BY ALL
