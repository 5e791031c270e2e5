-- uses: staged_students
SELECT
    tenant_code, api_year, student_id, record_id, first_name, last_name,
    coalesce(birth_date, old_birth_date) AS birth_date,
    data_model_version, pull_timestamp
FROM staged_students
