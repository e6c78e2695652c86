-- Each box's newest event.
SELECT mac, group_id AS channel, min(event_ts) OVER (PARTITION BY mac) AS first_seen, event_ts AS last_seen,
       event_ts + INTERVAL 600 SECOND > max(event_ts) OVER () AS reporting
FROM tv_events
WHERE mac IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY mac ORDER BY event_ts DESC, log_partition DESC, log_offset DESC) = 1
