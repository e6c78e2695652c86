-- Switches per ordered pair of channels.
WITH records AS (
    SELECT DISTINCT log_partition, log_offset, event_ts, mac, group_id AS channel
    FROM tv_events
    WHERE group_id IS NOT NULL AND mac IS NOT NULL
),
steps AS (
    SELECT *, lag(channel) OVER in_order AS from_channel, lag(event_ts) OVER in_order AS since
    FROM records
    WINDOW in_order AS (PARTITION BY mac ORDER BY event_ts, log_partition, log_offset)
)
SELECT from_channel, channel AS to_channel, count(*) AS switches, count(DISTINCT mac) AS devices,
       count(*) / sum(count(*)) OVER (PARTITION BY from_channel) AS share
FROM steps
WHERE from_channel <> channel AND event_ts <= since + INTERVAL 10 MINUTE
GROUP BY from_channel, channel
