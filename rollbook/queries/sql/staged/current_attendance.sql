-- The newest copy of each record in raw_attendance, unless a tombstone is as new or newer.
-- uses: tombstones
WITH newest AS (
    SELECT
        *,
        TRY_CAST(v AS JSON) AS doc,
        doc ->> '$.id' AS record_id,
        {'at': pull_timestamp, 'file': filename, 'line': file_row_number} AS pulled
    FROM raw_attendance
    WHERE json_type(doc, '$.id') = 'VARCHAR'
    QUALIFY row_number() OVER (
        PARTITION BY tenant_code, api_year, name, record_id ORDER BY pulled DESC
    ) = 1
)
SELECT newest.*
FROM newest LEFT JOIN tombstones USING (tenant_code, api_year, name, record_id)
WHERE deleted_at IS NULL OR deleted_at < pull_timestamp
