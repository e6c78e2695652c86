-- Devices per channel and number of days watched.
WITH days AS (
    SELECT DISTINCT group_id AS channel, mac, event_ts::DATE AS event_day
    FROM tv_events
    WHERE group_id IS NOT NULL AND mac IS NOT NULL
),
frequencies AS (SELECT channel, mac, count(*)::INT AS days_watched FROM days GROUP BY ALL),
variety AS (SELECT mac, count(DISTINCT channel) AS channels FROM days GROUP BY ALL)
SELECT channel, days_watched, count(*) AS devices,
       (sum(count(*)) OVER (PARTITION BY channel ORDER BY days_watched DESC))::BIGINT AS devices_at_least,
       count(*) FILTER (channels = 1) AS exclusive_devices
FROM frequencies JOIN variety USING (mac)
GROUP BY channel, days_watched
