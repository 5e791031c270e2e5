-- uses: staged_transcripts, letter_scale
WITH counted AS (
    SELECT *, if(exclude_from_gpa, NULL, gpa_points) AS points
    FROM staged_transcripts LEFT JOIN letter_scale ON letter_grade = lower(trim(letter, ' '))
    QUALIFY api_year = max(api_year) OVER (
        PARTITION BY tenant_code, student_id, course_code, school_year, term_sequence
    )
)
SELECT
    tenant_code, student_id, school_year, term_sequence,
    sum(coalesce(attempted, 0)) OVER term::DOUBLE AS term_credits_attempted,
    sum(coalesce(earned, 0)) OVER term::DOUBLE AS term_credits_earned,
    avg(points) OVER term AS term_gpa,
    sum(coalesce(earned, 0)) OVER so_far::DOUBLE AS cumulative_credits_earned,
    avg(points) OVER so_far AS cumulative_gpa
FROM counted
WINDOW
    term AS (PARTITION BY tenant_code, student_id, school_year, term_sequence),
    so_far AS (PARTITION BY tenant_code, student_id ORDER BY school_year, term_sequence)
QUALIFY row_number() OVER term = 1
