-- uses: student_dimension
WITH RECURSIVE links AS (
    SELECT tenant_code, student_id, json_array(state_student_id)::VARCHAR AS link
    FROM student_dimension
    WHERE state_student_id != ''
    UNION
    SELECT
        tenant_code, student_id,
        json_array(lower(trim(first_name, ' ')), lower(trim(last_name, ' ')), birth_date)::VARCHAR
    FROM student_dimension
    WHERE trim(first_name, ' ') != '' AND trim(last_name, ' ') != '' AND birth_date IS NOT NULL
),
reached(tenant_code, student_id, other_tenant, other_student) AS (
    SELECT tenant_code, student_id, tenant_code, student_id FROM student_dimension
    UNION
    SELECT r.tenant_code, r.student_id, b.tenant_code, b.student_id
    FROM reached r
    JOIN links a ON a.tenant_code = r.other_tenant AND a.student_id = r.other_student
    JOIN links b ON b.link = a.link
),
persons AS (
    SELECT tenant_code, student_id, min([other_tenant, other_student]) AS person
    FROM reached
    GROUP BY ALL
)
SELECT
    tenant_code, api_year, student_id,
    person[1] AS person_tenant_code,
    person[2] AS person_student_id,
    count(*) OVER (PARTITION BY person) AS person_rows,
    count(DISTINCT tenant_code) OVER (PARTITION BY person) AS person_tenants
FROM student_dimension JOIN persons USING (tenant_code, student_id)
