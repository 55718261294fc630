-- Keys holding two or more documents.
SELECT symbol, window_start, count(*) AS docs, list(doc_id ORDER BY doc_id) AS doc_ids,
  count(DISTINCT (window_end, avg_price, max_price, min_price, sum_volume, count_trades)) > 1 AS measures_differ
FROM bar_docs GROUP BY symbol, window_start HAVING count(*) >= 2
