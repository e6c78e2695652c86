-- Reach and minutes by hour, by day and in total; a null channel stands for all.
WITH minutes AS (
    SELECT DISTINCT group_id AS channel, mac, date_trunc('minute', event_ts) AS minute
    FROM tv_events
    WHERE group_id IS NOT NULL AND mac IS NOT NULL
),
periods AS (
    SELECT 'hour' AS grain, date_trunc('hour', minute) AS period_start, * FROM minutes
    UNION ALL SELECT 'day', date_trunc('day', minute), * FROM minutes
    UNION ALL SELECT 'total', NULL, * FROM minutes
)
SELECT grain, period_start, channel, count(DISTINCT mac) AS reach, count(DISTINCT (mac, minute)) AS device_minutes
FROM periods
GROUP BY GROUPING SETS ((grain, period_start, channel), (grain, period_start))
