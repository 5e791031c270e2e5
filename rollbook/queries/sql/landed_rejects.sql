-- uses: routed_files, landed_lines
SELECT filename, 0::BIGINT AS file_row_number, refusal AS reason, NULL::VARCHAR AS line
FROM routed_files
WHERE refusal IS NOT NULL
UNION ALL
SELECT filename, file_row_number, 'bad_json', line FROM landed_lines WHERE NOT loads
