-- uses: resource_rows
WITH documents AS (
    SELECT
        name, data_model_version, pull_timestamp,
        TRY_CAST(v AS JSON) AS doc,
        count(*) OVER (PARTITION BY name, data_model_version) AS documents
    FROM resource_rows
    WHERE json_type(doc) = 'OBJECT' AND len(json_keys(doc)) = list_unique(json_keys(doc))
)
SELECT
    name, data_model_version, field,
    CASE json_type(doc, '/' || field)
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN 'array'
        WHEN 'NULL' THEN 'null'
        ELSE 'number'
    END AS json_type,
    count(*) AS row_count,
    count(*) / max(documents) AS share,
    min(pull_timestamp) AS first_seen,
    max(pull_timestamp) AS last_seen
FROM (SELECT *, unnest(json_keys(doc)) AS field FROM documents)
GROUP BY ALL
