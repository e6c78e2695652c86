-- Average audience and share per channel and quarter hour.
WITH minutes AS (
    SELECT DISTINCT group_id AS channel, mac, date_trunc('minute', event_ts) AS minute
    FROM tv_events
    WHERE group_id IS NOT NULL AND mac IS NOT NULL
)
SELECT channel, time_bucket(INTERVAL 15 MINUTE, minute) AS slot_start, count(*) AS device_minutes,
       count(*) / 15 AS avg_audience, count(*) / sum(count(*)) OVER (PARTITION BY slot_start) AS share
FROM minutes
GROUP BY channel, slot_start
