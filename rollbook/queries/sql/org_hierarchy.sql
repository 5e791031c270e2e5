-- uses: staged_schools, staged_districts, staged_states
SELECT tenant_code, api_year, school_id, school_name, lea_id, lea_name, sea_id, sea_name
FROM staged_schools
LEFT JOIN staged_districts USING (tenant_code, api_year, lea_id)
LEFT JOIN staged_states USING (tenant_code, api_year, sea_id)
