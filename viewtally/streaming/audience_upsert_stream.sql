-- Distinct devices per channel and minute, over all events.
SELECT group_id AS channel, date_trunc('minute', event_ts) AS window_start, count(DISTINCT (mac, 0)) AS audience
FROM tv_events
WHERE group_id IS NOT NULL
GROUP BY ALL
