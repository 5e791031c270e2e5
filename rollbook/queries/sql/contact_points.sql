-- uses: adults, rules
WITH entries AS (
    SELECT *, 'parent_email_types' AS rule_table, unnest(emails) AS entry FROM adults
    UNION ALL
    SELECT *, 'parent_phone_number_types', unnest(phones) FROM adults
),
typed AS (
    SELECT
        tenant_code, api_year, contact_id,
        cells[2] AS kind,
        if(rule_table = 'parent_email_types', entry ->> '$.address', NULL) AS email,
        if(rule_table = 'parent_email_types', NULL, entry ->> '$.number') AS phone
    FROM entries JOIN rules USING (rule_table)
    WHERE cells[1] = regexp_replace(entry ->> '$.typeDescriptor', '^uri://[^#]*#', '')
)
SELECT
    tenant_code, api_year, contact_id,
    max(email) FILTER (kind = 'home') AS home_email,
    max(email) FILTER (kind = 'work') AS work_email,
    max(phone) FILTER (kind = 'home') AS home_phone,
    max(phone) FILTER (kind = 'work') AS work_phone,
    max(phone) FILTER (kind = 'mobile') AS mobile_phone
FROM adults LEFT JOIN typed USING (tenant_code, api_year, contact_id)
GROUP BY ALL
