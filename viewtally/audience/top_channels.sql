-- The ten most watched channels of each hour.
WITH minutes AS (
    SELECT DISTINCT group_id AS channel, mac, date_trunc('minute', event_ts) AS minute
    FROM tv_events
    WHERE group_id IS NOT NULL AND mac IS NOT NULL
),
chart AS (
    SELECT date_trunc('hour', minute) AS hour_start, channel, count(*) AS device_minutes,
           row_number() OVER (PARTITION BY hour_start ORDER BY count(*) DESC, channel)::INT AS place
    FROM minutes
    GROUP BY hour_start, channel
)
SELECT this.hour_start, this.place, this.channel, this.device_minutes, earlier.place AS previous_place
FROM chart this
LEFT JOIN chart earlier ON earlier.channel = this.channel AND earlier.hour_start = this.hour_start - INTERVAL 1 HOUR
WHERE this.place <= 10
