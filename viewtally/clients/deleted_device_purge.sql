-- The rows per day that a purge keeps and removes.
WITH latest AS (
    SELECT * FROM client_log
    WHERE record_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY log_offset DESC, log_partition DESC) = 1
)
SELECT e.event_ts::DATE AS event_day, count(*) - count(gone.record_key) AS rows_kept,
       count(gone.record_key) AS rows_removed, count(DISTINCT gone.record_key) AS devices_removed
FROM tv_events e LEFT JOIN (SELECT record_key FROM latest WHERE client IS NULL) gone ON gone.record_key = e.mac
GROUP BY ALL
