-- Current clients without an event in the last 72 hours of the log.
WITH latest AS (
    SELECT * FROM client_log
    WHERE record_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY log_offset DESC, log_partition DESC) = 1
),
clients AS (SELECT * FROM latest WHERE client IS NOT NULL)
SELECT client.client_id AS client_id, count(DISTINCT c.record_key) AS n_devices, max(e.event_ts) AS last_seen
FROM clients c LEFT JOIN tv_events e ON e.mac = c.record_key
WHERE client.client_id IS NOT NULL
GROUP BY 1
HAVING last_seen IS NULL OR last_seen < (SELECT max(event_ts) FROM tv_events) - INTERVAL 72 HOUR
