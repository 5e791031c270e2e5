-- uses: profiles
WITH coded AS (
    SELECT *, list_distinct([regexp_replace(d, '^uri://[^#]*#', '') FOR d IN races]) AS codes
    FROM profiles
)
SELECT
    tenant_code, api_year, student_id,
    len(codes)::INTEGER AS race_count,
    CASE
        WHEN is_hispanic THEN 'Latinx'
        WHEN len(codes) >= 2 THEN 'Multiple'
        ELSE coalesce(codes[1], 'Unknown')
    END AS race_ethnicity
FROM coded
