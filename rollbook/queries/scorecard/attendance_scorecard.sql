-- Attendance and suspensions per school, district and state. A student counts once in each group.
-- key: grain, tenant_code?, api_year, org_id?
WITH members AS (
    SELECT
        grain, api_year, org_id, tenant_code, student_id,
        bool_or(is_chronic) AS is_chronic,
        bool_or(was_suspended) AS was_suspended,
        sum(days_enrolled) AS enrolled,
        sum(CAST(days_absent AS DECIMAL(18, 2))) AS absent
    FROM {wh.student_standing}
    UNPIVOT INCLUDE NULLS (
        org_id FOR grain IN (school_id AS school, lea_id AS district, sea_id AS state)
    )
    GROUP BY ALL
)
SELECT
    grain,
    IF(grain = 'state', NULL, tenant_code) AS tenant_code,
    api_year,
    org_id,
    count(*) AS students,
    count_if(is_chronic) AS chronic_students,
    count_if(was_suspended) AS suspended_students,
    sum(enrolled) AS days_enrolled,
    DOUBLE(sum(absent)) AS days_absent,
    DOUBLE(100 * (sum(enrolled) - sum(absent))) / sum(enrolled) AS attendance_rate
FROM members
GROUP BY 1, 2, 3, 4
