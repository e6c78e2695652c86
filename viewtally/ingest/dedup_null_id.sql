-- The first arrival per key and minute, and all rows without a key.
SELECT log_partition, log_offset, event_ts, arrived_at, record_key, group_id, mac
FROM tv_events
QUALIFY record_key IS NULL
     OR row_number() OVER (PARTITION BY record_key, date_trunc('minute', event_ts)
                           ORDER BY arrived_at, log_partition, log_offset) = 1
