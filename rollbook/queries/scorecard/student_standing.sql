-- Each student's attendance at a school, its agencies, and whether they were suspended from it.
-- key: tenant_code, api_year, student_id, school_id
WITH suspensions AS (
    SELECT DISTINCT tenant_code, api_year, student_id, school_id, is_oss
    FROM {wh.classify_actions}
    WHERE is_oss
)
SELECT
    tenant_code, api_year, student_id, school_id, lea_id, sea_id,
    days_enrolled, days_absent, is_chronic,
    is_oss IS NOT NULL AS was_suspended
FROM {wh.chronic_absence}
LEFT JOIN {wh.org_hierarchy} USING (tenant_code, api_year, school_id)
LEFT JOIN suspensions USING (tenant_code, api_year, student_id, school_id)
