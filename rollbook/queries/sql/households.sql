-- uses: union_contacts
WITH RECURSIVE homes AS (
    SELECT tenant_code, api_year, student_id AS member, contact_id
    FROM union_contacts
    WHERE lives_with
),
reached(tenant_code, api_year, student_id, member) AS (
    SELECT tenant_code, api_year, student_id, student_id FROM union_contacts
    UNION
    SELECT tenant_code, api_year, student_id, sibling.member
    FROM reached
    JOIN homes USING (tenant_code, api_year, member)
    JOIN homes sibling USING (tenant_code, api_year, contact_id)
)
SELECT
    tenant_code, api_year, student_id,
    min(member) AS household_id,
    count(DISTINCT member) AS household_students,
    count(DISTINCT contact_id) AS household_adults
FROM reached LEFT JOIN homes USING (tenant_code, api_year, member)
GROUP BY ALL
