-- Final five-minute audiences with 30 seconds of grace.
WITH timed AS (
    SELECT *,
           time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start,
           window_start + INTERVAL 5 MINUTE AS window_end,
           max(event_ts) OVER (PARTITION BY log_partition ORDER BY log_offset
                               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
    FROM tv_events
    WHERE group_id IS NOT NULL
),
judged AS (
    SELECT *,
           coalesce(window_end + INTERVAL 30 SECOND <= stream_time, false) AS late,
           window_end + INTERVAL 30 SECOND <= (SELECT max(event_ts) FROM timed) AS closed
    FROM timed
)
SELECT group_id AS channel, window_start, window_end, count(DISTINCT (mac, 0)) AS audience
FROM judged
WHERE closed AND NOT late
GROUP BY ALL
