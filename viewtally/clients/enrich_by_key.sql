-- Each keyed event with the current client of its tidied address.
WITH latest AS (
    SELECT * FROM client_log
    WHERE record_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY log_offset DESC, log_partition DESC) = 1
),
events AS (
    SELECT *, translate(mac, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ- ', 'abcdefghijklmnopqrstuvwxyz:') AS lookup_key
    FROM tv_events WHERE record_key IS NOT NULL
)
SELECT e.log_partition, e.log_offset, e.event_ts, e.mac, lookup_key, e.group_id AS channel,
       c.client.client_id AS client_id, coalesce(c.client.mac = e.mac, false) AS mac_agrees
FROM events e JOIN latest c ON c.record_key = lookup_key
WHERE c.client IS NOT NULL
