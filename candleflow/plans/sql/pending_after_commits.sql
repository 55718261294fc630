-- Messages the default consumer group has not processed yet.
WITH latest AS (
  SELECT partition, arg_max("offset", (committed_at, "offset")) AS committed_offset
  FROM offset_commits WHERE group_id = 'bar-aggregator' GROUP BY ALL
), range AS (
  SELECT partition, min("offset") AS log_start, max("offset") + 1 AS log_end FROM tick_messages GROUP BY ALL
), pos AS (
  SELECT partition, greatest(coalesce(committed_offset, log_start), log_start) AS position
  FROM range LEFT JOIN latest USING (partition)
), msgs AS (SELECT DISTINCT partition, "offset", "timestamp", value FROM tick_messages)
SELECT m.partition, m."offset", m."timestamp" AT TIME ZONE 'UTC' AS "timestamp", m.value
FROM msgs m JOIN pos USING (partition) WHERE m."offset" >= pos.position
