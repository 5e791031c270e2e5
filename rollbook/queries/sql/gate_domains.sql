-- uses: resource_rows
WITH tagged AS (
    SELECT tenant_code, api_year, name, domain, program_family, count(*) AS kept_rows
    FROM resource_rows LEFT JOIN endpoints USING (name)
    GROUP BY ALL
)
SELECT 'default' AS setting, * FROM tagged WHERE domain IS DISTINCT FROM 'assessment'
UNION ALL
SELECT 'lean', *
FROM tagged
WHERE coalesce(domain, '') NOT IN ('assessment', 'discipline')
    AND coalesce(program_family, '') NOT IN ('cte', 'food_service')
