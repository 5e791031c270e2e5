-- uses: current_students
SELECT
    tenant_code, api_year, pulled,
    doc ->> '$.studentUniqueId' AS student_id,
    doc ->> '$.firstName' AS first_name,
    doc ->> '$.lastSurname' AS last_name,
    TRY_CAST(doc ->> '$.birthDate' AS DATE) AS birth_date,
    TRY_CAST(doc ->> '$.birthData.birthDate' AS DATE) AS old_birth_date,
    record_id, data_model_version, pull_timestamp
FROM current_students
WHERE name = 'students'
    AND student_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tenant_code, api_year, student_id
    ORDER BY pulled DESC
) = 1
