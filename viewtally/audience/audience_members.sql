-- The devices of each channel and minute, in one text.
WITH minutes AS (
    SELECT DISTINCT group_id AS channel, mac, date_trunc('minute', event_ts) AS minute
    FROM tv_events
    WHERE group_id IS NOT NULL AND mac IS NOT NULL
)
SELECT channel, minute AS window_start, count(*) AS n_members, string_agg(mac, '|' ORDER BY mac) AS members
FROM minutes
GROUP BY ALL
