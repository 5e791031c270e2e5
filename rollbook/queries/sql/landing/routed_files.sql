-- Each landed file with what its path says, its table, and the reason to refuse it.
-- uses: endpoint_tables
WITH paths AS (
    SELECT
        filename, body,
        split_part(filename, '/', 2) AS tenant_code,
        TRY_CAST(split_part(filename, '/', 3) AS INTEGER) AS api_year,
        try_strptime(split_part(filename, '/', 4), '%Y%m%dT%H%M%S') AS pulled_utc,
        regexp_replace(split_part(filename, '/', 5), '_deletes$', '') AS name,
        ends_with(split_part(filename, '/', 5), '_deletes') AS is_delete,
        filename SIMILAR TO 'landing/[^/]+/\d{4}/\d{8}T\d{6}/[^/]+/\d+\.jsonl' AS has_form
    FROM landed_files
)
SELECT
    filename, body, tenant_code, api_year, name, is_delete,
    pulled_utc::DATE AS pull_date,
    pulled_utc AT TIME ZONE 'UTC' AS pull_timestamp,
    CASE
        WHEN is_delete THEN '_deletes'
        WHEN contains(name, 'Descriptor') THEN '_descriptors'
        ELSE table_name
    END AS target_table,
    CASE
        WHEN NOT has_form OR pulled_utc IS NULL THEN 'bad_path'
        WHEN table_name IS NULL THEN 'unknown_endpoint'
        WHEN enabled IS NOT TRUE THEN 'disabled'
        WHEN is_delete AND fetch_deletes IS NOT TRUE THEN 'disabled'
        WHEN is_delete AND contains(name, 'Descriptor') THEN 'disabled'
    END AS refusal
FROM paths LEFT JOIN endpoint_tables USING (name)
