-- Store documents whose window_start lies in the store's whole extent.
WITH extent AS (
  SELECT min(TRY_STRPTIME(window_start, '%Y-%m-%dT%H:%M:%S')) AS lo,
         max(TRY_STRPTIME(window_start, '%Y-%m-%dT%H:%M:%S')) + INTERVAL 1 SECOND AS hi
  FROM bar_docs
)
SELECT d.* FROM bar_docs d, extent
WHERE TRY_STRPTIME(window_start, '%Y-%m-%dT%H:%M:%S') >= lo AND TRY_STRPTIME(window_start, '%Y-%m-%dT%H:%M:%S') < hi
