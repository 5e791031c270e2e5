-- uses: chronic_absence, org_hierarchy, classify_actions
WITH standing AS (
    SELECT *, EXISTS (
        FROM classify_actions a
        WHERE is_oss AND a.tenant_code = c.tenant_code AND a.api_year = c.api_year
            AND a.student_id = c.student_id AND a.school_id = c.school_id
    ) AS was_suspended
    FROM chronic_absence c LEFT JOIN org_hierarchy USING (tenant_code, api_year, school_id)
),
grouped AS (
    SELECT 'school' AS grain, tenant_code AS owner, school_id AS org_id, * FROM standing
    UNION ALL SELECT 'district', tenant_code, lea_id, * FROM standing
    UNION ALL SELECT 'state', NULL, sea_id, * FROM standing
)
SELECT
    grain, owner AS tenant_code, api_year, org_id,
    count(DISTINCT (tenant_code, student_id)) AS students,
    count(DISTINCT (tenant_code, student_id)) FILTER (is_chronic) AS chronic_students,
    count(DISTINCT (tenant_code, student_id)) FILTER (was_suspended) AS suspended_students,
    sum(days_enrolled)::BIGINT AS days_enrolled,
    sum(days_absent) AS days_absent,
    100 * (sum(days_enrolled) - sum(days_absent)) / sum(days_enrolled) AS attendance_rate
FROM grouped
GROUP BY grain, owner, api_year, org_id
