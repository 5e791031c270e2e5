-- uses: chronic_absence, student_subgroups
SELECT
    tenant_code, api_year, school_id, subgroup_category, subgroup_value,
    count(DISTINCT student_id) AS students,
    count(*) FILTER (is_chronic) AS chronic_students,
    sum(c.days_enrolled)::BIGINT AS days_enrolled,
    sum(c.days_absent) AS days_absent,
    100 * sum(c.days_enrolled - c.days_absent) / sum(c.days_enrolled) AS attendance_rate
FROM chronic_absence c JOIN student_subgroups USING (tenant_code, api_year, student_id)
GROUP BY ALL
