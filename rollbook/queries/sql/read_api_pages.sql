-- uses: live_documents
WITH served AS (
    SELECT
        tenant_code, api_year, name, change_version,
        if(page_size >= 1, page_size, 500) AS size,
        row_number() OVER (
            PARTITION BY tenant_code, api_year, name ORDER BY change_version
        ) - 1 AS rows_before
    FROM live_documents JOIN endpoints USING (name)
    WHERE enabled
)
SELECT
    tenant_code, api_year, name,
    rows_before // size + 1 AS page_number,
    min(rows_before) AS page_offset,
    count(*) AS row_count,
    min(change_version) AS first_version,
    max(change_version) AS last_version
FROM served
GROUP BY ALL
