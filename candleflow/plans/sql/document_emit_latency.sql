-- Per day of window_end: insertion latency of documents.
WITH d AS (
  SELECT CAST(substr(window_end, 1, 10) AS DATE) AS day,
    CAST(('0x' || substr(doc_id, 1, 8)) AS BIGINT) - epoch(TRY_STRPTIME(window_end, '%Y-%m-%dT%H:%M:%S'))::BIGINT AS latency
  FROM bar_docs WHERE TRY_STRPTIME(window_end, '%Y-%m-%dT%H:%M:%S') IS NOT NULL
)
SELECT day, count(*) AS docs, min(latency) AS min_latency, max(latency) AS max_latency, avg(latency) AS mean_latency
FROM d GROUP BY day
