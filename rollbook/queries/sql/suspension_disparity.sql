-- uses: student_subgroups, classify_actions
WITH members AS (
    SELECT *
    FROM student_subgroups
    LEFT JOIN (
        SELECT DISTINCT tenant_code, api_year, student_id, is_oss FROM classify_actions WHERE is_oss
    ) USING (tenant_code, api_year, student_id)
),
subgroups AS (
    SELECT
        tenant_code, api_year, subgroup_category, subgroup_value,
        count(*) AS students,
        count(is_oss) AS suspended_students
    FROM members
    GROUP BY ALL
)
SELECT
    g.*,
    g.suspended_students / g.students AS suspension_rate,
    (everyone.suspended_students - g.suspended_students)
        / nullif(everyone.students - g.students, 0) AS others_rate,
    suspension_rate / nullif(others_rate, 0) AS risk_ratio
FROM subgroups g JOIN subgroups everyone USING (tenant_code, api_year)
WHERE everyone.subgroup_category = 'all_students'
