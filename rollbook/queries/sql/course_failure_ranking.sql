-- uses: grade_points, staged_sections, staged_offerings
WITH courses AS (
    SELECT
        tenant_code, api_year, school_id, course_code,
        count(*) AS grade_count,
        count(*) FILTER (is_dorf) AS dorf_count,
        count(*) FILTER (is_dorf) / count(*) AS dorf_rate
    FROM grade_points
    JOIN staged_sections USING (tenant_code, api_year, section_id)
    JOIN staged_offerings USING (tenant_code, api_year, local_code, school_id, session_name)
    WHERE is_mapped AND course_code IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT
    *,
    row_number() OVER (
        PARTITION BY tenant_code, api_year, school_id ORDER BY dorf_rate DESC, course_code
    )::INTEGER AS failure_rank
FROM courses
QUALIFY failure_rank <= 3
