-- Per feed file: all lines, blank lines and lines per class.
WITH body AS (
  SELECT file_name, line_no, regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS line
  FROM tick_lines WHERE line_no > 0
), scanned AS (
  SELECT file_name, line_no, line,
         list_transform(string_split(line, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS parts
  FROM body WHERE line <> ''
), classed AS (
  SELECT *,
    CASE
      WHEN len(parts) = 10 THEN CASE WHEN list_bool_or(list_transform(parts[3:9], lambda x: x <> '' AND NOT (
            regexp_full_match(x, '[+-]?(([0-9](_?[0-9])*)(\.([0-9](_?[0-9])*)?)?|\.[0-9](_?[0-9])*)([eE][+-]?[0-9](_?[0-9])*)?')
            OR regexp_full_match(lower(x), '[+-]?(nan|inf|infinity)')))) THEN 'bad_number' ELSE 'wide' END
      WHEN len(parts) = 7 THEN CASE WHEN list_bool_or(list_transform(parts[2:6], lambda x: x <> '' AND NOT (
            regexp_full_match(x, '[+-]?(([0-9](_?[0-9])*)(\.([0-9](_?[0-9])*)?)?|\.[0-9](_?[0-9])*)([eE][+-]?[0-9](_?[0-9])*)?')
            OR regexp_full_match(lower(x), '[+-]?(nan|inf|infinity)')))) THEN 'bad_number' ELSE 'narrow' END
      ELSE 'bad_arity'
    END AS kind
  FROM scanned
), totals AS (
  SELECT file_name, count(*) AS lines,
    count(*) FILTER (WHERE line_no > 0 AND regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') = '') AS blank
  FROM tick_lines GROUP BY file_name
)
SELECT t.file_name, t.lines, t.blank,
  count(c.kind) FILTER (WHERE c.kind = 'wide') AS wide, count(c.kind) FILTER (WHERE c.kind = 'narrow') AS narrow,
  count(c.kind) FILTER (WHERE c.kind = 'bad_arity') AS bad_arity, count(c.kind) FILTER (WHERE c.kind = 'bad_number') AS bad_number
FROM totals t LEFT JOIN classed c USING (file_name) GROUP BY t.file_name, t.lines, t.blank
