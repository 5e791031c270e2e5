-- uses: staged_assignments, staged_staff, staged_employments
WITH employers AS (
    SELECT tenant_code, api_year, staff_id, org_id AS employer_org_id, hire_date
    FROM staged_employments
    WHERE make_date(api_year, 3, 1) BETWEEN hire_date AND coalesce(end_date, 'infinity')
    QUALIFY row_number() OVER (
        PARTITION BY tenant_code, api_year, staff_id ORDER BY hire_date DESC, org_id DESC
    ) = 1
)
SELECT
    tenant_code, api_year, staff_id, org_id, begin_date,
    regexp_replace(classification, '^uri://[^#]*#', '') AS classification,
    last_name, employer_org_id, hire_date
FROM staged_assignments
LEFT JOIN staged_staff USING (tenant_code, api_year, staff_id)
LEFT JOIN employers USING (tenant_code, api_year, staff_id)
WHERE make_date(api_year, 3, 1) BETWEEN begin_date AND coalesce(end_date, 'infinity')
