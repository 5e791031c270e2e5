-- uses: staged_grades
WITH old_records AS (
    SELECT *, TRY_CAST(v AS JSON) AS doc
    FROM (SELECT *, false AS deleted FROM raw_outcomes UNION ALL SELECT *, true FROM raw_deletes)
    WHERE name = 'grades' AND json_type(doc, '$.id') = 'VARCHAR'
        AND pull_timestamp < TIMESTAMPTZ '2024-11-03 00:00:00+00'
    QUALIFY NOT deleted AND row_number() OVER (
        PARTITION BY tenant_code, api_year, doc ->> '$.id'
        ORDER BY pull_timestamp DESC, deleted DESC, filename DESC, file_row_number DESC
    ) = 1
),
old_grades AS (
    SELECT
        tenant_code, api_year,
        doc ->> '$.studentReference.studentUniqueId' AS student_id,
        doc ->> '$.sectionReference.sectionIdentifier' AS section_id,
        TRY_CAST(doc ->> '$.periodSequence' AS BIGINT) AS period_sequence,
        doc ->> '$.letterGradeEarned' AS letter
    FROM old_records
    WHERE student_id IS NOT NULL AND section_id IS NOT NULL AND period_sequence IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY tenant_code, api_year, student_id, section_id, period_sequence
        ORDER BY pull_timestamp DESC, filename DESC, file_row_number DESC
    ) = 1
)
SELECT
    tenant_code, api_year, student_id, section_id, period_sequence,
    CASE
        WHEN o.student_id IS NULL THEN 'added'
        WHEN n.student_id IS NULL THEN 'removed'
        ELSE 'changed'
    END AS change_type,
    o.letter AS old_letter,
    n.letter AS new_letter
FROM old_grades o
FULL JOIN staged_grades n USING (tenant_code, api_year, student_id, section_id, period_sequence)
WHERE o.student_id IS NULL OR n.student_id IS NULL OR o.letter IS DISTINCT FROM n.letter
