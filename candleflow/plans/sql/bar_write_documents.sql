-- Bar writes as documents with ISO text bounds.
SELECT symbol, strftime(window_start AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') AS window_start,
  strftime(window_end AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') AS window_end,
  avg_price, max_price, min_price, sum_volume, count_trades
FROM bar_writes WHERE window_start IS NOT NULL
