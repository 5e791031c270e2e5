-- uses: resource_rows, tombstones
WITH copies AS (
    SELECT DISTINCT
        tenant_code, api_year, name,
        TRY_CAST(v AS JSON) ->> '$.id' AS record_id,
        filename, file_row_number, pull_timestamp
    FROM resource_rows
    WHERE json_type(TRY_CAST(v AS JSON), '$.id') = 'VARCHAR'
)
SELECT
    copies.*,
    count(*) OVER record AS copies,
    coalesce(deleted_at >= pull_timestamp, false) AS is_deleted
FROM copies LEFT JOIN tombstones USING (tenant_code, api_year, name, record_id)
WINDOW record AS (PARTITION BY tenant_code, api_year, name, record_id)
QUALIFY row_number() OVER (
    record ORDER BY pull_timestamp DESC, filename DESC, file_row_number DESC
) = 1
