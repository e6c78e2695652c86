-- The cost of each grace period.
WITH timed AS (
    SELECT *,
           time_bucket(INTERVAL 1 MINUTE, event_ts) AS window_start,
           window_start + INTERVAL 1 MINUTE AS window_end,
           max(event_ts) OVER (PARTITION BY log_partition ORDER BY log_offset
                               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
    FROM (SELECT DISTINCT * FROM tv_events)
    WHERE group_id IS NOT NULL
),
graces AS (SELECT unnest([0, 1, 5, 15, 60, 300]) AS grace_seconds),
viewers AS (
    SELECT grace_seconds, group_id, window_start, mac,
           count(*) FILTER (window_end + to_seconds(grace_seconds) <= stream_time) AS late, late = count(*) AS lost
    FROM timed, graces
    GROUP BY grace_seconds, group_id, window_start, mac
)
SELECT grace_seconds, sum(late)::BIGINT AS late_events, count(*) FILTER (lost) AS lost_viewers,
       count(DISTINCT (group_id, window_start)) FILTER (lost) AS windows_affected,
       lost_viewers / count(*) AS lost_share
FROM viewers
GROUP BY grace_seconds
