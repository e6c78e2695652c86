-- Each assigning client record with its box's first event in the 24 hours from then on.
SELECT c.log_partition, c.log_offset, c.record_key, c.client.client_id AS client_id, c.event_ts AS assigned_ts,
       min(e.event_ts) AS first_event_ts
FROM client_log c
LEFT JOIN tv_events e
    ON e.mac = c.record_key AND e.event_ts >= c.event_ts AND e.event_ts < c.event_ts + INTERVAL 24 HOUR
WHERE c.record_key IS NOT NULL AND c.client IS NOT NULL
GROUP BY ALL
