-- Distinct devices per channel over five minutes, for every finished minute.
WITH punctual AS (
    SELECT * FROM tv_events
    WHERE event_ts BETWEEN arrived_at - INTERVAL 5 MINUTE AND arrived_at + INTERVAL 5 MINUTE
),
used AS (
    SELECT DISTINCT group_id AS channel, mac, event_ts FROM punctual WHERE group_id IS NOT NULL AND mac IS NOT NULL
)
SELECT channel, date_trunc('minute', event_ts) - to_minutes(back) AS window_start,
       window_start + INTERVAL 5 MINUTE AS window_end, count(DISTINCT mac) AS audience
FROM used, range(5) steps(back)
WHERE window_end + INTERVAL 10 MINUTE <= (SELECT max(event_ts) FROM used)
GROUP BY channel, window_start
