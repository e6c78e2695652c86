-- The unmatched devices that match once case and separators are ignored.
WITH latest AS (
    SELECT * FROM client_log
    WHERE record_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY log_offset DESC, log_partition DESC) = 1
),
clients AS (SELECT * FROM latest WHERE client IS NOT NULL),
devices AS (
    SELECT mac, translate(mac, 'ABCDEF:- ', 'abcdef') AS canonical_mac, count(*) AS n_events
    FROM (SELECT DISTINCT * FROM tv_events)
    WHERE mac NOT IN (SELECT record_key FROM clients)
    GROUP BY mac
)
SELECT mac, canonical_mac, record_key AS matched_key, client.client_id AS client_id,
       count(*) OVER (PARTITION BY mac) AS n_candidates, n_events
FROM devices JOIN clients ON translate(record_key, 'ABCDEF:- ', 'abcdef') = canonical_mac
WHERE regexp_full_match(canonical_mac, '[0-9a-f]{12}')
QUALIFY row_number() OVER (PARTITION BY mac ORDER BY record_key) = 1
