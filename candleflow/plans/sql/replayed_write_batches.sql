-- Batches written more than once and whether their contents agree.
WITH d AS (SELECT DISTINCT * FROM bar_writes),
per_bar AS (
  SELECT run_id, batch_id, count(*) AS n FROM d
  GROUP BY run_id, batch_id, symbol, window_start, window_end, avg_price, max_price, min_price, sum_volume, count_trades
), agg AS (SELECT run_id, batch_id, min(n) AS min_n, sum(n) AS distinct_rows FROM per_bar GROUP BY ALL),
raw AS (SELECT run_id, batch_id, count(DISTINCT written_at) AS deliveries, count(*) AS rows FROM bar_writes GROUP BY ALL)
SELECT run_id, batch_id, deliveries, rows, min_n = deliveries AS same_content
FROM raw JOIN agg USING (run_id, batch_id) WHERE deliveries > 1 OR rows > distinct_rows
