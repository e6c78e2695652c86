-- The first punctual arrival per channel, device and minute.
WITH punctual AS (
    SELECT * FROM tv_events
    WHERE event_ts BETWEEN arrived_at - INTERVAL 5 MINUTE AND arrived_at + INTERVAL 5 MINUTE
)
SELECT group_id, mac, date_trunc('minute', event_ts) AS window_start, log_partition, log_offset, event_ts
FROM punctual
QUALIFY row_number() OVER (PARTITION BY group_id, mac, window_start ORDER BY arrived_at, log_partition, log_offset) = 1
