-- uses: classify_actions
SELECT
    tenant_code, api_year, school_id, student_id,
    count(*) AS action_count,
    count(DISTINCT incident_id) AS incident_count,
    count(*) FILTER (is_oss) AS oss_count,
    count(*) FILTER (is_iss) AS iss_count,
    count(*) FILTER (is_exp) AS expulsion_count,
    count(*) FILTER (is_minor) AS minor_count,
    count(*) FILTER (NOT is_mapped) AS unmapped_count
FROM classify_actions
GROUP BY ALL
