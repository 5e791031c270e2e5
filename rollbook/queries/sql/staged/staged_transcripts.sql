-- uses: current_outcomes
SELECT
    tenant_code, api_year, pulled,
    doc ->> '$.studentReference.studentUniqueId' AS student_id,
    doc ->> '$.courseReference.courseCode' AS course_code,
    TRY_CAST(doc ->> '$.schoolYear' AS BIGINT) AS school_year,
    TRY_CAST(doc ->> '$.termSequence' AS BIGINT) AS term_sequence,
    doc ->> '$.finalLetterGradeEarned' AS letter,
    TRY_CAST(doc ->> '$.attemptedCredits' AS DECIMAL(18, 2)) AS attempted,
    TRY_CAST(doc ->> '$.earnedCredits' AS DECIMAL(18, 2)) AS earned
FROM current_outcomes
WHERE name = 'courseTranscripts'
    AND student_id IS NOT NULL AND course_code IS NOT NULL
    AND school_year IS NOT NULL
    AND term_sequence IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tenant_code, api_year, student_id, course_code, school_year, term_sequence
    ORDER BY pulled DESC
) = 1
