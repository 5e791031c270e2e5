-- uses: checked_rule_lines
SELECT
    rule_table, line_number, status,
    if(well_formed, array_to_string(cells[:key_count], '|'), NULL) AS rule_key,
    if(well_formed, len(cells) - list_count(cells), NULL)::INTEGER AS null_cells
FROM (SELECT *, status IN ('loaded', 'duplicate_key') AS well_formed FROM checked_rule_lines)
