-- The lines of accepted files that are not blank, and whether each is one JSON object.
-- uses: routed_files
WITH lines AS (
    SELECT
        * EXCLUDE (body, pieces),
        unnest(pieces) AS line,
        generate_subscripts(pieces, 1) AS file_row_number
    FROM (SELECT *, string_split(replace(body, E'\r\n', E'\n'), E'\n') AS pieces FROM routed_files)
    WHERE refusal IS NULL
)
SELECT
    *,
    TRY_CAST(line AS JSON) AS doc,
    coalesce(
        json_type(doc) = 'OBJECT' AND len(json_keys(doc)) = list_unique(json_keys(doc)), false
    ) AS loads,
    if(json_type(doc, '$.id') = 'VARCHAR', doc ->> '$.id', NULL) AS record_id
FROM lines
WHERE trim(line, E' \t') != ''
