-- uses: resource_rows
WITH counts AS (
    SELECT tenant_code, api_year, name, count(*) AS row_count FROM resource_rows GROUP BY ALL
),
expected AS (
    SELECT tenant_code, api_year, name FROM counts
    UNION
    SELECT
        tenant_code, api_year,
        unnest((SELECT list(name) FROM endpoints WHERE is_required AND namespace = 'core'))
    FROM counts
)
SELECT
    tenant_code, api_year, name,
    coalesce(counts.row_count, 0) AS row_count,
    coalesce(endpoints.is_required AND namespace = 'core', false) AS is_required,
    counts.row_count IS NULL AS is_missing,
    coalesce(description, '[NO DESCRIPTION FOUND]') AS description
FROM expected LEFT JOIN counts USING (tenant_code, api_year, name) LEFT JOIN endpoints USING (name)
