-- The versions of each box's client record.
WITH changes AS (
    SELECT * FROM client_log
    WHERE record_key IS NOT NULL
    QUALIFY client IS DISTINCT FROM lag(client) OVER (PARTITION BY record_key ORDER BY log_offset, log_partition)
)
SELECT record_key, (count(client) OVER in_order)::INT AS version, client.client_id AS client_id, client.mac AS mac,
       arrived_at AS valid_from, lead(arrived_at) OVER in_order AS valid_to,
       CASE lead(client IS NULL) OVER in_order WHEN true THEN 'deletion' WHEN false THEN 'change' END AS ended_by
FROM changes
WINDOW in_order AS (PARTITION BY record_key ORDER BY log_offset, log_partition)
QUALIFY client IS NOT NULL
