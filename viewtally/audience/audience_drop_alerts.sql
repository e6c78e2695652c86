-- The minutes with less than half the mean audience of the five before.
WITH minutes AS (
    SELECT DISTINCT group_id AS channel, mac, date_trunc('minute', event_ts) AS minute
    FROM tv_events
    WHERE group_id IS NOT NULL AND mac IS NOT NULL
),
audience AS (SELECT channel, minute, count(*) AS audience FROM minutes GROUP BY ALL),
baselines AS (
    SELECT channel, minute + to_minutes(ahead) AS minute, sum(audience) / 5 AS baseline
    FROM audience, range(1, 6) steps(ahead)
    GROUP BY 1, 2
)
SELECT channel, minute AS window_start, coalesce(audience.audience, 0) AS audience, baseline
FROM baselines LEFT JOIN audience USING (channel, minute)
WHERE baseline >= 2 AND coalesce(audience.audience, 0) < baseline / 2
  AND minute + INTERVAL 1 MINUTE <= (SELECT max(event_ts) FROM tv_events WHERE group_id IS NOT NULL AND mac IS NOT NULL)
