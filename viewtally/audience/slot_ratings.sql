-- Reach, average and peak audience of each requested slot.
WITH minutes AS (
    SELECT DISTINCT group_id AS channel, mac, date_trunc('minute', event_ts) AS minute
    FROM tv_events
    WHERE group_id IS NOT NULL AND mac IS NOT NULL
),
slots AS (
    SELECT *, (floor(epoch_us(to_ts) / 60000000) - ceil(epoch_us(from_ts) / 60000000) + 1)::BIGINT AS n_minutes
    FROM audience_requests
    WHERE group_id IS NOT NULL AND from_ts <= to_ts
),
watched AS (
    SELECT request_id, mac, count(*) OVER (PARTITION BY request_id, minute) AS audience
    FROM slots JOIN minutes ON channel = group_id AND minute BETWEEN from_ts AND to_ts
)
SELECT request_id, n_minutes, count(DISTINCT mac) AS reach, count(mac) AS device_minutes,
       coalesce(max(audience), 0) AS peak_audience, count(mac) / nullif(n_minutes, 0) AS avg_audience
FROM slots LEFT JOIN watched USING (request_id)
GROUP BY request_id, n_minutes
