-- Feed lines after line 0, stripped, blank lines dropped.
WITH body AS (
  SELECT file_name, line_no, regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS line
  FROM tick_lines WHERE line_no > 0
)
SELECT file_name, line_no, line FROM body WHERE line <> ''
