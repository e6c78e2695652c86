-- Devices and their clients per channel and minute.
WITH minutes AS (
    SELECT DISTINCT group_id AS channel, mac, date_trunc('minute', event_ts) AS minute
    FROM tv_events
    WHERE group_id IS NOT NULL AND mac IS NOT NULL
),
latest AS (
    SELECT * FROM client_log
    WHERE record_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY log_offset DESC, log_partition DESC) = 1
),
clients AS (SELECT * FROM latest WHERE client IS NOT NULL)
SELECT channel, minute AS window_start, count(*) AS devices, count(DISTINCT client.client_id) AS households,
       count(*) FILTER (client.client_id IS NULL) AS unmatched_devices
FROM minutes LEFT JOIN clients ON record_key = mac
GROUP BY ALL
