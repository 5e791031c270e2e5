-- uses: chronic_absence, staged_schools
SELECT
    tenant_code, api_year, school_id, level_numeric, level_label, school_name,
    count(*) AS students,
    count(*) FILTER (is_chronic) AS chronic_students,
    count(*) / sum(count(*)) OVER (PARTITION BY tenant_code, api_year, school_id) AS share_of_school
FROM chronic_absence LEFT JOIN staged_schools USING (tenant_code, api_year, school_id)
GROUP BY tenant_code, api_year, school_id, level_numeric, level_label, school_name
