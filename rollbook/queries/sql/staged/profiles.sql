-- Each student's newest demographic record.
-- uses: staged_demographics
SELECT *
FROM staged_demographics
QUALIFY row_number() OVER (PARTITION BY tenant_code, api_year, student_id ORDER BY pulled DESC) = 1
