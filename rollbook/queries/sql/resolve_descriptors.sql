-- uses: staged_enrollments, load_descriptors
WITH split AS (
    SELECT
        *,
        coalesce(
            nullif(regexp_extract(grade, '^(uri://[^/]+/).*#', 1), ''), 'uri://core.example/'
        ) AS grade_namespace,
        regexp_replace(grade, '^uri://[^#]*#', '') AS grade_code,
        coalesce(
            nullif(regexp_extract(exit_type, '^(uri://[^/]+/).*#', 1), ''), 'uri://core.example/'
        ) AS exit_host,
        regexp_replace(exit_type, '^uri://[^#]*#', '') AS exit_code
    FROM staged_enrollments
)
SELECT
    tenant_code, api_year, student_id, school_id, entry_date,
    if(grade IS NULL, NULL, e.grade_namespace) AS grade_namespace,
    grade_code,
    (
        SELECT max(short_description) FROM load_descriptors d
        WHERE d.tenant_code = e.tenant_code AND d.api_year = e.api_year
            AND d.name = 'gradeLevelDescriptors' AND d.code_value = e.grade_code
            AND starts_with(d.namespace, e.grade_namespace)
    ) AS grade_description,
    if(exit_type IS NULL, NULL, exit_host) AS exit_namespace,
    exit_code,
    (
        SELECT max(short_description) FROM load_descriptors d
        WHERE d.tenant_code = e.tenant_code AND d.api_year = e.api_year
            AND d.name = 'exitWithdrawTypeDescriptors' AND d.code_value = e.exit_code
            AND starts_with(d.namespace, e.exit_host)
    ) AS exit_description
FROM split e
