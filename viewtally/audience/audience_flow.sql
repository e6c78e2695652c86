-- Where each channel's devices of a minute came from, and where those of the minute before went.
WITH minutes AS (
    SELECT DISTINCT group_id AS channel, mac, date_trunc('minute', event_ts) AS minute
    FROM tv_events
    WHERE group_id IS NOT NULL AND mac IS NOT NULL
),
both_minutes AS (
    SELECT channel, mac, minute, true AS now, false AS before FROM minutes
    UNION ALL
    SELECT channel, mac, minute + INTERVAL 1 MINUTE, false, true FROM minutes
),
presence AS (
    SELECT channel, mac, minute, bool_or(now) AS now, bool_or(before) AS before FROM both_minutes GROUP BY ALL
),
anywhere AS (SELECT mac, minute, bool_or(now) AS on_now, bool_or(before) AS on_before FROM both_minutes GROUP BY ALL)
SELECT channel, minute AS window_start,
       count(*) FILTER (now AND before) AS stayed,
       count(*) FILTER (NOT before AND on_before) AS from_other,
       count(*) FILTER (NOT before AND NOT on_before) AS switched_on,
       count(*) FILTER (NOT now AND on_now) AS to_other,
       count(*) FILTER (NOT now AND NOT on_now) AS switched_off
FROM presence JOIN anywhere USING (mac, minute)
GROUP BY ALL
