-- uses: resource_rows
SELECT
    CASE grouping(tenant_code, api_year, name)
        WHEN 0 THEN 'resource' WHEN 1 THEN 'year' WHEN 3 THEN 'tenant' ELSE 'total'
    END AS grain,
    tenant_code, api_year, name,
    count(*) AS row_count,
    count(*) - count(DISTINCT (filename, file_row_number)) AS repeated_rows,
    count(DISTINCT filename) AS file_count,
    max(pull_timestamp) AS last_pull,
    max(pull_timestamp) + INTERVAL 24 HOUR < (SELECT max(pull_timestamp) FROM resource_rows)
        AS is_stale
FROM resource_rows
GROUP BY ROLLUP (tenant_code, api_year, name)
