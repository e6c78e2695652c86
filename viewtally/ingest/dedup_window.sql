-- The first arrival per channel, device and minute.
SELECT log_partition, log_offset, event_ts, arrived_at, group_id, mac
FROM tv_events
QUALIFY row_number() OVER (PARTITION BY group_id, mac, date_trunc('minute', event_ts)
                           ORDER BY arrived_at, log_partition, log_offset) = 1
