-- Contacts, and the parents who are not also contacts.
-- uses: staged_contacts, staged_parents
SELECT * FROM staged_contacts
UNION ALL
SELECT * FROM staged_parents ANTI JOIN staged_contacts USING (tenant_code, api_year, contact_id)
