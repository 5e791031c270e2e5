-- uses: staged_grades, letter_scale
SELECT
    tenant_code, api_year, student_id, section_id, period_sequence, letter_grade,
    grade_sort_index IS NOT NULL AS is_mapped,
    gpa_points, exclude_from_gpa, is_dorf, grade_sort_index
FROM (SELECT *, lower(trim(letter, ' ')) AS letter_grade FROM staged_grades)
LEFT JOIN letter_scale USING (letter_grade)
