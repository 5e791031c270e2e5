-- uses: profiles, rules
WITH found AS (
    SELECT tenant_code, api_year, student_id, cells[2] AS indicator
    FROM (SELECT *, unnest(characteristics) AS d FROM profiles)
    JOIN rules ON cells[1] = regexp_replace(d, '^uri://[^#]*#', '')
    WHERE rule_table = 'student_characteristics'
)
SELECT
    tenant_code, api_year, student_id,
    count(*) FILTER (indicator = 'is_economic_disadvantaged') > 0 AS is_economic_disadvantaged,
    count(*) FILTER (indicator = 'is_foster') > 0 AS is_foster,
    count(*) FILTER (indicator = 'is_homeless') > 0 AS is_homeless
FROM profiles LEFT JOIN found USING (tenant_code, api_year, student_id)
GROUP BY ALL
