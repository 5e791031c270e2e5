WITH last_pull AS (
    SELECT *, TRY_CAST(v AS JSON) AS doc
    FROM raw_descriptors
    QUALIFY pull_timestamp = max(pull_timestamp) OVER (PARTITION BY tenant_code, api_year, name)
)
SELECT
    tenant_code, api_year, name,
    doc ->> '$.namespace' AS namespace,
    doc ->> '$.codeValue' AS code_value,
    doc ->> '$.shortDescription' AS short_description,
    pull_timestamp
FROM last_pull
WHERE namespace IS NOT NULL AND code_value IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tenant_code, api_year, name, namespace, code_value
    ORDER BY filename DESC, file_row_number DESC
) = 1
