-- The closed minutes whose audience grows with the late events.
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
SELECT group_id AS channel, window_start,
       count(DISTINCT (mac, 0)) FILTER (NOT late) AS published, count(DISTINCT (mac, 0)) AS corrected
FROM judged
WHERE closed
GROUP BY group_id, window_start
HAVING published <> corrected
