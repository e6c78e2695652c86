-- The devices without a client record in force.
WITH latest AS (
    SELECT * FROM client_log
    WHERE record_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY log_offset DESC, log_partition DESC) = 1
),
clients AS (SELECT * FROM latest WHERE client IS NOT NULL)
SELECT mac, CASE WHEN mac IN (SELECT record_key FROM latest) THEN 'deleted' ELSE 'unknown' END AS reason,
       count(*) AS n_events, min(event_ts) AS first_seen, max(event_ts) AS last_seen
FROM (SELECT DISTINCT * FROM tv_events)
WHERE mac IS NOT NULL AND mac NOT IN (SELECT record_key FROM clients)
GROUP BY mac
