-- Students per staff member at each school.
-- key: tenant_code, api_year, school_id
WITH students AS (
    SELECT tenant_code, api_year, school_id, count(DISTINCT student_id) AS students
    FROM {build.valid_enrollments}
    GROUP BY ALL
),
staff AS (
    SELECT tenant_code, api_year, school_id, count(*) AS staff
    FROM {stage.staff_school_associations}
    GROUP BY ALL
)
SELECT *, students / staff AS students_per_staff
FROM students LEFT JOIN staff USING (tenant_code, api_year, school_id)
