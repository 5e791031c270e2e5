-- The last deletion of each record.
SELECT
    tenant_code, api_year, name,
    TRY_CAST(v AS JSON) ->> '$.id' AS record_id,
    max(pull_timestamp) AS deleted_at
FROM raw_deletes
GROUP BY ALL
