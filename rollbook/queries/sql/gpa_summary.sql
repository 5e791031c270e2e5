-- uses: grade_points
SELECT
    tenant_code, api_year, student_id,
    count(*) AS grade_count,
    count(*) FILTER (NOT is_mapped) AS unmapped_count,
    count(*) FILTER (NOT exclude_from_gpa) AS gpa_grade_count,
    count(*) FILTER (is_dorf) AS dorf_count,
    avg(gpa_points) FILTER (NOT exclude_from_gpa) AS gpa
FROM grade_points
GROUP BY ALL
