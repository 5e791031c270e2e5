-- uses: current_organizations
SELECT
    tenant_code, api_year, pulled,
    doc ->> '$.graduationPlanName' AS plan_name,
    TRY_CAST(doc ->> '$.totalRequiredCredits' AS DECIMAL(18, 2)) AS required,
    doc -> '$.creditsBySubjects[*]' AS subject_credits
FROM current_organizations
WHERE name = 'graduationPlans'
    AND plan_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tenant_code, api_year, plan_name
    ORDER BY pulled DESC
) = 1
