-- Each event record with the client record that applied at its time.
SELECT e.log_partition, e.log_offset, e.event_ts, e.mac,
       CASE WHEN c.record_key IS NULL THEN 'unknown' WHEN c.client IS NULL THEN 'deleted' ELSE 'matched' END AS status,
       c.client.client_id AS client_id
FROM tv_events e LEFT JOIN client_log c ON c.record_key = e.mac AND c.event_ts <= e.event_ts
WHERE e.mac IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY e.log_partition, e.log_offset
                           ORDER BY c.event_ts DESC, c.log_offset DESC, c.log_partition DESC) = 1
