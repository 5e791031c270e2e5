-- uses: staged_contact_links, staged_parent_links, adults
WITH links AS (
    SELECT *, 'contacts' AS source FROM staged_contact_links
    UNION ALL
    SELECT *, 'parents'
    FROM staged_parent_links
    ANTI JOIN staged_contact_links USING (tenant_code, api_year, student_id, contact_id)
)
SELECT
    tenant_code, api_year, student_id, contact_id, source,
    regexp_replace(relation, '^uri://[^#]*#', '') AS relation,
    is_primary, lives_with, first_name, last_name
FROM links LEFT JOIN adults USING (tenant_code, api_year, contact_id)
