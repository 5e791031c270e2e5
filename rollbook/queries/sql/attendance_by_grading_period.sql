-- uses: daily_attendance, current_organizations
WITH periods AS (
    SELECT
        tenant_code, api_year,
        TRY_CAST(doc ->> '$.schoolReference.schoolId' AS BIGINT) AS school_id,
        TRY_CAST(doc ->> '$.periodSequence' AS BIGINT) AS period_sequence,
        TRY_CAST(doc ->> '$.beginDate' AS DATE) AS begin_date,
        TRY_CAST(doc ->> '$.endDate' AS DATE) AS end_date
    FROM current_organizations
    WHERE name = 'gradingPeriods' AND period_sequence IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY tenant_code, api_year, school_id, period_sequence ORDER BY pulled DESC
    ) = 1
)
SELECT
    tenant_code, api_year, student_id, school_id, period_sequence,
    count(*) AS days_enrolled,
    sum(is_absent) AS days_absent,
    100 * avg(1 - is_absent) AS attendance_rate
FROM daily_attendance JOIN periods USING (tenant_code, api_year, school_id)
WHERE calendar_date BETWEEN begin_date AND coalesce(end_date, 'infinity')
GROUP BY ALL
