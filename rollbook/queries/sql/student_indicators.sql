-- uses: profiles, rules
WITH found AS (
    SELECT tenant_code, api_year, student_id, cells[2] AS target, entry ->> '$.indicator' AS text
    FROM (SELECT *, unnest(indicators) AS entry FROM profiles)
    JOIN rules ON rule_table = 'student_indicators' AND cells[1] = (entry ->> '$.indicatorName')
)
SELECT
    tenant_code, api_year, student_id,
    max(TRY_CAST(text AS BOOLEAN)) FILTER (
        target = 'has_home_internet' AND lower(text) IN ('true', 'false')
    ) AS has_home_internet,
    max(TRY_CAST(text AS INTEGER)) FILTER (
        target = 'device_count' AND text SIMILAR TO '[+-]?[0-9]+'
    ) AS device_count,
    max(TRY_CAST(text AS DOUBLE)) FILTER (target = 'bus_miles') AS bus_miles,
    max(TRY_CAST(text AS DATE)) FILTER (target = 'first_enrolled_on') AS first_enrolled_on,
    max(text) FILTER (target = 'advisor') AS advisor
FROM profiles LEFT JOIN found USING (tenant_code, api_year, student_id)
GROUP BY ALL
