-- Dense hourly grid per series with the number of bars per cell.
WITH cur AS (
  SELECT *, TRY_STRPTIME(window_start, '%Y-%m-%dT%H:%M:%S') AS ws
  FROM bar_docs
  QUALIFY row_number() OVER (PARTITION BY symbol, window_start ORDER BY doc_id DESC) = 1
), extent AS (
  SELECT min(TRY_STRPTIME(window_start, '%Y-%m-%dT%H:%M:%S')) AS lo,
         max(TRY_STRPTIME(window_start, '%Y-%m-%dT%H:%M:%S')) + INTERVAL 1 SECOND AS hi
  FROM bar_docs
), ranged AS (
  SELECT cur.*, time_bucket(INTERVAL 1 HOUR, ws, TIMESTAMP '1970-01-01') AS bucket
  FROM cur, extent WHERE ws >= lo AND ws < hi
), buckets AS (
  SELECT unnest(generate_series(time_bucket(INTERVAL 1 HOUR, lo, TIMESTAMP '1970-01-01'),
                                time_bucket(INTERVAL 1 HOUR, hi - INTERVAL 1 MICROSECOND, TIMESTAMP '1970-01-01'),
                                INTERVAL 1 HOUR)) AS bucket
  FROM extent
), series AS (SELECT DISTINCT symbol FROM ranged), counts AS (SELECT bucket, symbol, count(*) AS bars FROM ranged GROUP BY ALL)
SELECT b.bucket, s.symbol, c.bars FROM series s CROSS JOIN buckets b
LEFT JOIN counts c ON c.bucket = b.bucket AND c.symbol IS NOT DISTINCT FROM s.symbol
