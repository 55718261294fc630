-- Per consumer group and partition: committed offset, log range and lag.
WITH latest AS (
  SELECT group_id, partition, arg_max("offset", (committed_at, "offset")) AS committed_offset
  FROM offset_commits GROUP BY ALL
), range AS (
  SELECT partition, min("offset") AS log_start, max("offset") + 1 AS log_end FROM tick_messages GROUP BY ALL
)
SELECT group_id, partition, committed_offset, log_start, log_end,
  log_end - least(greatest(committed_offset, log_start), log_end) AS lag,
  coalesce(committed_offset < log_start OR committed_offset > log_end, false) AS out_of_range
FROM latest LEFT JOIN range USING (partition)
