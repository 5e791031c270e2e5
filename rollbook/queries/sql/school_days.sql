-- uses: staged_calendar_dates, rules
WITH teaching AS (
    SELECT DISTINCT tenant_code, api_year, school_id, calendar_date, true AS teaches
    FROM (SELECT *, unnest(calendar_events) AS d FROM staged_calendar_dates)
    JOIN rules
        ON rule_table = 'calendar_events' AND lower(cells[3]) = 'true'
        AND cells[2] = regexp_replace(d, '^uri://[^#]*#', '')
        AND cells[1] = coalesce(
            nullif(regexp_extract(d, '^(uri://[^/]+/).*#', 1), ''), 'uri://core.example/'
        )
)
SELECT
    tenant_code, api_year, school_id, calendar_date,
    teaches IS NOT NULL AS is_school_day,
    if(teaches, row_number() OVER (
        PARTITION BY tenant_code, api_year, school_id, teaches ORDER BY calendar_date
    ), NULL)::INTEGER AS day_number
FROM (SELECT DISTINCT tenant_code, api_year, school_id, calendar_date FROM staged_calendar_dates)
LEFT JOIN teaching USING (tenant_code, api_year, school_id, calendar_date)
