-- Per symbol: first and last stored bar, bars, missing minutes.
WITH b AS (SELECT symbol, TRY_STRPTIME(window_start, '%Y-%m-%dT%H:%M:%S') AS s FROM bar_docs)
SELECT symbol, min(s) AS first_start, max(s) AS last_start, count(DISTINCT s) AS bars,
  CAST(date_diff('minute', min(s), max(s)) + 1 - count(DISTINCT s) AS BIGINT) AS missing
FROM b WHERE s IS NOT NULL GROUP BY symbol
