-- Copies, gaps and backward timestamps per log and partition.
WITH logs AS (
    SELECT 'tv_events' AS source, log_partition, log_offset, event_ts FROM tv_events UNION ALL
    SELECT 'tv_event_json' AS source, log_partition, log_offset, event_ts FROM tv_event_json UNION ALL
    SELECT 'tv_event_avro' AS source, log_partition, log_offset, event_ts FROM tv_event_avro UNION ALL
    SELECT 'client_log' AS source, log_partition, log_offset, event_ts FROM client_log UNION ALL
    SELECT 'client_json' AS source, log_partition, log_offset, event_ts FROM client_json
),
records AS (
    SELECT *, count(*) AS copies,
           log_offset - lag(log_offset) OVER in_order - 1 AS skipped,
           event_ts < lag(event_ts) OVER in_order AS backwards
    FROM logs
    GROUP BY source, log_partition, log_offset, event_ts
    WINDOW in_order AS (PARTITION BY source, log_partition ORDER BY log_offset)
)
SELECT source, log_partition, sum(copies)::BIGINT AS n_rows, count(*) AS n_records,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset, count(*) FILTER (skipped > 0) AS n_gaps,
       coalesce(sum(skipped), 0)::BIGINT AS missing_offsets, count(*) FILTER (backwards) AS n_backwards
FROM records
GROUP BY ALL
