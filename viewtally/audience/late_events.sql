-- The records that miss the grace period.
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
SELECT DISTINCT log_partition, log_offset, event_ts, group_id, mac, stream_time,
       (epoch_us(stream_time) - epoch_us(window_end + INTERVAL 5 SECOND)) // 1000 AS missed_by_ms
FROM judged
WHERE late
