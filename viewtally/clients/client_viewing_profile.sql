-- Each client's viewing over all their boxes.
WITH latest AS (
    SELECT * FROM client_log
    WHERE record_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY log_offset DESC, log_partition DESC) = 1
),
clients AS (SELECT * FROM latest WHERE client IS NOT NULL),
watched AS (
    SELECT client.client_id AS client_id, mac, group_id, e.event_ts, date_trunc('minute', e.event_ts) AS minute
    FROM tv_events e JOIN clients c ON c.record_key = e.mac
    WHERE group_id IS NOT NULL AND client.client_id IS NOT NULL
),
favourites AS (
    SELECT client_id, group_id AS favourite_channel
    FROM watched
    GROUP BY client_id, group_id
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY count(DISTINCT (mac, minute)) DESC, group_id) = 1
)
SELECT client_id, count(DISTINCT mac) AS n_devices, count(DISTINCT group_id) AS n_channels,
       count(DISTINCT event_ts::DATE) AS active_days, count(DISTINCT (mac, minute)) AS device_minutes,
       favourite_channel, max(event_ts) AS last_seen
FROM watched JOIN favourites USING (client_id)
GROUP BY ALL
