-- Each keyed event with the current client of its box.
WITH latest AS (
    SELECT * FROM client_log
    WHERE record_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY log_offset DESC, log_partition DESC) = 1
),
clients AS (SELECT * FROM latest WHERE client IS NOT NULL)
SELECT e.log_partition, e.log_offset, e.event_ts, e.record_key,
       c.client.mac AS clientmac, e.mac AS iptvmac, c.client.client_id AS clientid
FROM tv_events e JOIN clients c ON c.record_key = e.mac
WHERE e.record_key IS NOT NULL
