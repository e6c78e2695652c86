-- Each keyed event with the client record that was in force when it arrived.
WITH events AS (SELECT *, row_number() OVER () AS row_id FROM tv_events WHERE record_key IS NOT NULL),
matched AS (
    SELECT e.*, c.client
    FROM events e JOIN client_log c ON c.record_key = e.mac AND c.arrived_at <= e.arrived_at
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY c.log_offset DESC, c.log_partition DESC) = 1
)
SELECT log_partition, log_offset, record_key, client.mac AS clientmac, mac AS iptvmac, client.client_id AS clientid
FROM matched
WHERE client IS NOT NULL
