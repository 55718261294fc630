-- Each (partition, offset) of the topic log once.
SELECT DISTINCT partition, "offset", key, value, "timestamp" AT TIME ZONE 'UTC' AS "timestamp" FROM tick_messages
