-- uses: latest_enrollments, staged_enrollments, staged_plans, staged_transcripts, staged_courses
WITH planned AS (
    SELECT tenant_code, api_year, student_id, plan_name, required, subject_credits
    FROM latest_enrollments
    JOIN staged_enrollments USING (tenant_code, api_year, student_id, school_id, entry_date)
    JOIN staged_plans USING (tenant_code, api_year, plan_name)
),
counted AS (
    SELECT tenant_code, p.api_year, student_id, course_code, earned
    FROM planned p JOIN staged_transcripts t USING (tenant_code, student_id)
    WHERE t.api_year <= p.api_year
    QUALIFY t.api_year = max(t.api_year) OVER (
        PARTITION BY tenant_code, p.api_year, student_id, course_code, school_year, term_sequence
    )
),
by_subject AS (
    SELECT
        tenant_code, api_year, student_id,
        regexp_replace(subject, '^uri://[^#]*#', '') AS code,
        sum(earned) AS credits
    FROM counted LEFT JOIN staged_courses USING (tenant_code, api_year, course_code)
    GROUP BY ALL
),
needs AS (
    SELECT
        tenant_code, api_year, student_id,
        regexp_replace(need ->> '$.academicSubjectDescriptor', '^uri://[^#]*#', '') AS code,
        TRY_CAST(need ->> '$.credits' AS DECIMAL(18, 2)) AS needed
    FROM (SELECT *, unnest(subject_credits) AS need FROM planned)
),
shortfalls AS (
    SELECT tenant_code, api_year, student_id, count(DISTINCT code) AS short
    FROM needs LEFT JOIN by_subject USING (tenant_code, api_year, student_id, code)
    WHERE coalesce(needed, 0) > coalesce(credits, 0)
    GROUP BY ALL
),
totals AS (
    SELECT tenant_code, api_year, student_id, sum(credits) AS total FROM by_subject GROUP BY ALL
)
SELECT
    tenant_code, api_year, student_id, plan_name,
    coalesce(required, 0)::DOUBLE AS credits_required,
    coalesce(total, 0)::DOUBLE AS credits_earned,
    coalesce(short, 0) AS subjects_short,
    subjects_short = 0 AND credits_earned >= credits_required AS is_complete
FROM planned
LEFT JOIN totals USING (tenant_code, api_year, student_id)
LEFT JOIN shortfalls USING (tenant_code, api_year, student_id)
