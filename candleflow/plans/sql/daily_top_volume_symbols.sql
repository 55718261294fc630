-- Per day, the five symbols with the most stored volume.
WITH cur AS (
  SELECT * FROM bar_docs
  QUALIFY row_number() OVER (PARTITION BY symbol, window_start ORDER BY doc_id DESC) = 1
), daily AS (
  SELECT CAST(substr(window_start, 1, 10) AS DATE) AS day, symbol, sum(sum_volume) AS total_volume
  FROM cur WHERE symbol IS NOT NULL AND TRY_STRPTIME(window_start, '%Y-%m-%dT%H:%M:%S') IS NOT NULL
  GROUP BY ALL HAVING sum(sum_volume) IS NOT NULL
)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY total_volume DESC, symbol) AS INTEGER) AS rank,
       symbol, total_volume
FROM daily QUALIFY rank <= 5
