-- The five documents with the greatest doc_id, ranked.
SELECT CAST(row_number() OVER (ORDER BY doc_id DESC) AS INTEGER) AS rank, *
FROM bar_docs ORDER BY doc_id DESC LIMIT 5
