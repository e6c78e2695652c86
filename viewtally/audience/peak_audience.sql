-- Each channel's busiest minute of each day.
WITH minutes AS (
    SELECT DISTINCT group_id AS channel, mac, date_trunc('minute', event_ts) AS minute
    FROM tv_events
    WHERE group_id IS NOT NULL AND mac IS NOT NULL
),
audience AS (SELECT channel, minute, count(*) AS audience FROM minutes GROUP BY ALL),
watching AS (SELECT minute, count(DISTINCT mac) AS all_devices FROM minutes GROUP BY ALL)
SELECT channel, minute::DATE AS event_day, minute AS peak_minute, audience AS peak_audience, all_devices,
       audience / all_devices AS peak_share
FROM audience JOIN watching USING (minute)
QUALIFY row_number() OVER (PARTITION BY channel, minute::DATE ORDER BY audience DESC, minute) = 1
