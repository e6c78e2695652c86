-- Each device's events, cut after ten minutes of silence.
WITH records AS (
    SELECT DISTINCT log_partition, log_offset, event_ts, mac, group_id AS channel
    FROM tv_events
    WHERE group_id IS NOT NULL AND mac IS NOT NULL
),
marked AS (
    SELECT *, row_number() OVER in_order AS position,
           coalesce(event_ts > lag(event_ts) OVER in_order + INTERVAL 600 SECOND, true) AS starts
    FROM records
    WINDOW in_order AS (PARTITION BY mac ORDER BY event_ts, log_partition, log_offset)
),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY mac ORDER BY position) AS session FROM marked)
SELECT mac, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS n_events,
       count(DISTINCT channel) AS n_channels,
       arg_min(channel, position) AS first_channel, arg_max(channel, position) AS last_channel
FROM numbered
GROUP BY mac, session
