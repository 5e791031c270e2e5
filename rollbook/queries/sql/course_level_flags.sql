-- uses: staged_courses, rules
WITH found AS (
    SELECT tenant_code, api_year, course_code, cells[2] AS indicator
    FROM (SELECT *, unnest(characteristics) AS d FROM staged_courses)
    JOIN rules ON cells[1] = regexp_replace(d, '^uri://[^#]*#', '')
    WHERE rule_table = 'course_level_characteristics'
)
SELECT
    tenant_code, api_year, course_code, course_title,
    count(*) FILTER (indicator = 'is_advanced') > 0 AS is_advanced,
    count(*) FILTER (indicator = 'is_ap') > 0 AS is_ap,
    count(*) FILTER (indicator = 'is_basic') > 0 AS is_basic,
    count(*) FILTER (indicator = 'is_core_subject') > 0 AS is_core_subject,
    count(*) FILTER (indicator = 'is_cte') > 0 AS is_cte,
    count(*) FILTER (indicator = 'is_distance_learning') > 0 AS is_distance_learning,
    count(*) FILTER (indicator = 'is_dual_credit') > 0 AS is_dual_credit,
    count(*) FILTER (indicator = 'is_ell') > 0 AS is_ell,
    count(*) FILTER (indicator = 'is_honors') > 0 AS is_honors,
    count(*) FILTER (indicator = 'is_ib') > 0 AS is_ib,
    count(*) FILTER (indicator = 'is_remedial') > 0 AS is_remedial,
    count(*) FILTER (indicator = 'is_swd') > 0 AS is_swd
FROM staged_courses LEFT JOIN found USING (tenant_code, api_year, course_code)
GROUP BY ALL
