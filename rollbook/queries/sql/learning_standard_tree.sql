-- uses: staged_standards
WITH RECURSIVE chain(tenant_code, api_year, start_id, standard_id, parent_id) AS (
    SELECT tenant_code, api_year, standard_id, standard_id, parent_id FROM staged_standards
    UNION
    SELECT tenant_code, api_year, start_id, up.standard_id, up.parent_id
    FROM chain JOIN staged_standards up USING (tenant_code, api_year)
    WHERE up.standard_id = chain.parent_id
),
tops AS (
    SELECT
        tenant_code, api_year,
        start_id AS standard_id,
        chain.standard_id AS top_id,
        if(chain.parent_id IS NULL, 'rooted', 'broken') AS status
    FROM chain
    ANTI JOIN staged_standards up
        ON up.tenant_code = chain.tenant_code AND up.api_year = chain.api_year
        AND up.standard_id = chain.parent_id
),
above AS (
    SELECT tenant_code, api_year, start_id AS standard_id, count(*) - 1 AS steps
    FROM chain
    GROUP BY tenant_code, api_year, start_id
),
below AS (
    SELECT tenant_code, api_year, standard_id, count(*) - 1 AS passing FROM chain GROUP BY ALL
)
SELECT
    tenant_code, api_year, standard_id,
    coalesce(status, 'cycle') AS status,
    top_id,
    if(top_id IS NULL, NULL, steps)::INTEGER AS depth,
    if(top_id IS NULL, NULL, passing) AS descendants
FROM above
JOIN below USING (tenant_code, api_year, standard_id)
LEFT JOIN tops USING (tenant_code, api_year, standard_id)
