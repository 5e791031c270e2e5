-- uses: current_organizations
SELECT
    tenant_code, api_year, pulled,
    TRY_CAST(doc ->> '$.schoolReference.schoolId' AS BIGINT) AS school_id,
    doc ->> '$.calendarCode' AS calendar_code,
    TRY_CAST(doc ->> '$.date' AS DATE) AS calendar_date,
    list_filter(doc ->> '$.calendarEvents[*]', lambda d: d IS NOT NULL) AS calendar_events
FROM current_organizations
WHERE name = 'calendarDates'
    AND school_id IS NOT NULL AND calendar_code IS NOT NULL
    AND calendar_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tenant_code, api_year, school_id, calendar_code, calendar_date
    ORDER BY pulled DESC
) = 1
