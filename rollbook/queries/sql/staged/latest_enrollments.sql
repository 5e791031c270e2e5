-- Each student's last valid enrollment of the year.
-- uses: valid_enrollments
SELECT *
FROM valid_enrollments
QUALIFY row_number() OVER (
    PARTITION BY tenant_code, api_year, student_id ORDER BY entry_date DESC, school_id DESC
) = 1
