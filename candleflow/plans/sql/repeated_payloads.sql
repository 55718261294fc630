-- Groups of messages with equal key and value.
WITH m AS (SELECT DISTINCT partition, "offset", key, value, "timestamp" FROM tick_messages)
SELECT key, value, count(*) AS messages, min("timestamp") AT TIME ZONE 'UTC' AS first_timestamp,
  max("timestamp") AT TIME ZONE 'UTC' AS last_timestamp
FROM m GROUP BY key, value HAVING count(*) >= 2
