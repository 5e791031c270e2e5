-- The loaded lines of all rule files, with their cells as text.
-- uses: checked_rule_lines
SELECT rule_table, cells FROM checked_rule_lines WHERE status = 'loaded'
