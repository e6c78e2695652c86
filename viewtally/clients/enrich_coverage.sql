-- Per hour, the rows that find a client and the reasons why the others do not.
WITH latest AS (
    SELECT * FROM client_log
    WHERE record_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY log_offset DESC, log_partition DESC) = 1
),
judged AS (
    SELECT date_trunc('hour', e.event_ts) AS hour_start,
           CASE WHEN e.mac IS NULL THEN 'no_address'
                WHEN e.record_key IS NULL THEN 'no_key'
                WHEN c.record_key IS NULL THEN 'unknown'
                WHEN c.client IS NULL THEN 'deleted'
                ELSE 'matched' END AS outcome
    FROM tv_events e LEFT JOIN latest c ON c.record_key = e.mac
)
SELECT hour_start, count(*) AS n_rows,
       count(*) FILTER (outcome = 'matched') AS "matched",
       count(*) FILTER (outcome = 'no_address') AS no_address,
       count(*) FILTER (outcome = 'no_key') AS no_key,
       count(*) FILTER (outcome = 'deleted') AS deleted,
       count(*) FILTER (outcome = 'unknown') AS "unknown",
       count(*) FILTER (outcome = 'matched') / count(*) AS coverage
FROM judged
GROUP BY hour_start
