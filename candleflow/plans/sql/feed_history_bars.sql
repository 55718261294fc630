-- One-minute bars from the feed lines' own time fields.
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
), ticks AS (
  SELECT file_name, line_no, kind AS layout, parts[1] AS source_ts,
    CASE WHEN kind = 'wide' THEN parts[2] END AS Asset_ID,
    CASE WHEN kind = 'wide' THEN CASE WHEN regexp_full_match(lower(parts[3]), '[+-]?(nan|inf|infinity)') OR parts[3] = '' THEN NULL ELSE TRY_CAST(replace(parts[3], '_', '') AS DOUBLE) END END AS count,
    CASE WHEN kind = 'wide' THEN CASE WHEN regexp_full_match(lower(parts[4]), '[+-]?(nan|inf|infinity)') OR parts[4] = '' THEN NULL ELSE TRY_CAST(replace(parts[4], '_', '') AS DOUBLE) END ELSE CASE WHEN regexp_full_match(lower(parts[2]), '[+-]?(nan|inf|infinity)') OR parts[2] = '' THEN NULL ELSE TRY_CAST(replace(parts[2], '_', '') AS DOUBLE) END END AS open,
    CASE WHEN kind = 'wide' THEN CASE WHEN regexp_full_match(lower(parts[5]), '[+-]?(nan|inf|infinity)') OR parts[5] = '' THEN NULL ELSE TRY_CAST(replace(parts[5], '_', '') AS DOUBLE) END ELSE CASE WHEN regexp_full_match(lower(parts[3]), '[+-]?(nan|inf|infinity)') OR parts[3] = '' THEN NULL ELSE TRY_CAST(replace(parts[3], '_', '') AS DOUBLE) END END AS high,
    CASE WHEN kind = 'wide' THEN CASE WHEN regexp_full_match(lower(parts[6]), '[+-]?(nan|inf|infinity)') OR parts[6] = '' THEN NULL ELSE TRY_CAST(replace(parts[6], '_', '') AS DOUBLE) END ELSE CASE WHEN regexp_full_match(lower(parts[4]), '[+-]?(nan|inf|infinity)') OR parts[4] = '' THEN NULL ELSE TRY_CAST(replace(parts[4], '_', '') AS DOUBLE) END END AS low,
    CASE WHEN kind = 'wide' THEN CASE WHEN regexp_full_match(lower(parts[7]), '[+-]?(nan|inf|infinity)') OR parts[7] = '' THEN NULL ELSE TRY_CAST(replace(parts[7], '_', '') AS DOUBLE) END ELSE CASE WHEN regexp_full_match(lower(parts[5]), '[+-]?(nan|inf|infinity)') OR parts[5] = '' THEN NULL ELSE TRY_CAST(replace(parts[5], '_', '') AS DOUBLE) END END AS close,
    CASE WHEN kind = 'wide' THEN CASE WHEN regexp_full_match(lower(parts[8]), '[+-]?(nan|inf|infinity)') OR parts[8] = '' THEN NULL ELSE TRY_CAST(replace(parts[8], '_', '') AS DOUBLE) END ELSE CASE WHEN regexp_full_match(lower(parts[6]), '[+-]?(nan|inf|infinity)') OR parts[6] = '' THEN NULL ELSE TRY_CAST(replace(parts[6], '_', '') AS DOUBLE) END END AS volume,
    CASE WHEN kind = 'wide' THEN CASE WHEN regexp_full_match(lower(parts[9]), '[+-]?(nan|inf|infinity)') OR parts[9] = '' THEN NULL ELSE TRY_CAST(replace(parts[9], '_', '') AS DOUBLE) END END AS vwap,
    CASE WHEN kind = 'wide' THEN parts[2] ELSE parts[7] END AS symbol
  FROM classed WHERE kind IN ('wide', 'narrow')
), timed AS (
  SELECT CASE
      WHEN regexp_full_match(source_ts, '[+-]?[0-9]+') AND TRY_CAST(source_ts AS BIGINT) BETWEEN -62135596800 AND 253402300799
        THEN make_timestamp(TRY_CAST(source_ts AS BIGINT) * 1000000)
      ELSE TRY_STRPTIME(source_ts, '%Y-%m-%d %H:%M:%S') END AS event_ts, close, volume, symbol
  FROM ticks
)
SELECT time_bucket(INTERVAL 1 MINUTE, event_ts, TIMESTAMP '1970-01-01') AS window_start,
  time_bucket(INTERVAL 1 MINUTE, event_ts, TIMESTAMP '1970-01-01') + INTERVAL 1 MINUTE AS window_end, symbol,
  avg(close) AS avg_price, max(close) AS max_price, min(close) AS min_price, sum(volume) AS sum_volume, count(*) AS count_trades
FROM timed WHERE event_ts IS NOT NULL GROUP BY ALL
