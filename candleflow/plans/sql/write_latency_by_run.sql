-- Per streaming run: seconds from each bar's window end to its write.
WITH d AS (SELECT DISTINCT * FROM bar_writes WHERE window_end IS NOT NULL)
SELECT run_id, count(*) AS bars,
  min(epoch_us(written_at) - epoch_us(window_end)) / 1e6 AS min_seconds,
  max(epoch_us(written_at) - epoch_us(window_end)) / 1e6 AS max_seconds,
  avg(epoch_us(written_at) - epoch_us(window_end)) / 1e6 AS mean_seconds
FROM d GROUP BY run_id
