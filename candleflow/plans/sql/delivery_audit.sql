-- Per delivery of bar writes: rows processed and the smallest key.
WITH d AS (SELECT DISTINCT * FROM bar_writes)
SELECT run_id, batch_id, written_at AT TIME ZONE 'UTC' AS written_at, count(window_start) AS processed,
  first(window_start AT TIME ZONE 'UTC' ORDER BY window_start, symbol NULLS FIRST) AS sample_window_start,
  first(symbol ORDER BY window_start, symbol NULLS FIRST) AS sample_symbol
FROM d GROUP BY run_id, batch_id, written_at
