-- The default four-point scale.
SELECT
    letter_grade,
    gpa_points::DOUBLE AS gpa_points,
    letter_grade IN ('cr', 'nc', 'p') AS exclude_from_gpa,
    letter_grade[1] IN ('d', 'f') OR letter_grade IN ('i', 'nc') AS is_dorf,
    grade_sort_index
FROM (
    VALUES
        (1, 'a+', 4.0), (2, 'a', 4.0), (3, 'a-', 3.7),
        (4, 'b+', 3.3), (5, 'b', 3.0), (6, 'b-', 2.7),
        (7, 'c+', 2.3), (8, 'c', 2.0), (9, 'c-', 1.7),
        (10, 'd+', 1.3), (11, 'd', 1.0), (12, 'd-', 0.7),
        (13, 'f+', 0.0), (14, 'f', 0.0), (15, 'f-', 0.0),
        (16, 'cr', 0.0), (17, 'i', 0.0), (18, 'nc', NULL), (19, 'p', NULL)
) AS scale(grade_sort_index, letter_grade, gpa_points)
