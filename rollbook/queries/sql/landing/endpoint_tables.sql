-- The catalog with each endpoint's table name.
SELECT
    *,
    lower(regexp_replace(
        regexp_replace(name, '([A-Z])([A-Z][a-z])', '\1_\2', 'g'), '([a-z0-9])([A-Z])', '\1_\2', 'g'
    )) AS table_name
FROM endpoints
