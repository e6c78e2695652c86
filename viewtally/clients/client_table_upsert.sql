-- The client record in force for each box.
WITH latest AS (
    SELECT * FROM client_log
    WHERE record_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY log_offset DESC, log_partition DESC) = 1
),
clients AS (SELECT * FROM latest WHERE client IS NOT NULL)
SELECT record_key, client.client_id AS client_id, client.mac AS mac, log_partition, log_offset FROM clients
