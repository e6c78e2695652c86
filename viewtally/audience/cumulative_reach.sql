-- Each channel's devices per day, new that day, and so far.
WITH days AS (
    SELECT DISTINCT group_id AS channel, mac, event_ts::DATE AS event_day
    FROM tv_events
    WHERE group_id IS NOT NULL AND mac IS NOT NULL
),
firsts AS (SELECT channel, mac, min(event_day) AS first_day FROM days GROUP BY ALL),
daily AS (SELECT channel, event_day, count(*) AS devices FROM days GROUP BY ALL),
growth AS (
    SELECT channel, event_day, count(*) FILTER (first_day = event_day) AS new_devices, count(*) AS cumulative_reach
    FROM firsts JOIN (SELECT DISTINCT event_day FROM days) ON first_day <= event_day
    GROUP BY ALL
)
SELECT channel, event_day, coalesce(devices, 0) AS daily_reach, new_devices, cumulative_reach
FROM growth LEFT JOIN daily USING (channel, event_day)
