-- Rejected lines per reason, with the first (file_name, line_no).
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
)
SELECT kind AS reason, count(*) AS lines, count(DISTINCT file_name) AS files,
  first(file_name ORDER BY file_name, line_no) AS example_file,
  first(line_no ORDER BY file_name, line_no) AS example_line_no
FROM classed WHERE kind IN ('bad_arity', 'bad_number') GROUP BY kind