-- One text message per channel and closed minute.
WITH timed AS (
    SELECT *,
           time_bucket(INTERVAL 1 MINUTE, event_ts) AS window_start,
           window_start + INTERVAL 1 MINUTE AS window_end,
           max(event_ts) OVER (PARTITION BY log_partition ORDER BY log_offset
                               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
    FROM tv_events
    WHERE group_id IS NOT NULL
),
judged AS (
    SELECT *,
           coalesce(window_end + INTERVAL 5 SECOND <= stream_time, false) AS late,
           window_end + INTERVAL 5 SECOND <= (SELECT max(event_ts) FROM timed) AS closed
    FROM timed
)
SELECT group_id AS record_key,
       'Audience for channel: ' || group_id || 'from ' || epoch_ms(window_start) || ' To ' || epoch_ms(window_end)
           || 'is : ' || count(DISTINCT (mac, 0)) AS message
FROM judged
WHERE closed AND NOT late
GROUP BY group_id, window_start, window_end
