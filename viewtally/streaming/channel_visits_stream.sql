-- The finished visits of each device to each channel.
WITH punctual AS (
    SELECT * FROM tv_events
    WHERE event_ts BETWEEN arrived_at - INTERVAL 5 MINUTE AND arrived_at + INTERVAL 5 MINUTE
),
used AS (
    SELECT DISTINCT group_id AS channel, mac, event_ts FROM punctual WHERE group_id IS NOT NULL AND mac IS NOT NULL
),
marked AS (
    SELECT *,
           event_ts > lag(event_ts) OVER (PARTITION BY mac, channel ORDER BY event_ts) + INTERVAL 600 SECOND AS starts
    FROM used
),
numbered AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY mac, channel ORDER BY event_ts) AS visit FROM marked)
SELECT mac, channel, min(event_ts) AS visit_start, max(event_ts) AS visit_end
FROM numbered
GROUP BY mac, channel, visit
HAVING visit_end + INTERVAL 30 MINUTE <= (SELECT max(event_ts) FROM used)
