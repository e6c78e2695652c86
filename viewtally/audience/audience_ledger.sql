-- Per hour, what the audience count does with each row.
WITH timed AS (
    SELECT *,
           time_bucket(INTERVAL 1 MINUTE, event_ts) + INTERVAL 65 SECOND AS deadline,
           max(event_ts) FILTER (group_id IS NOT NULL) OVER in_log_order AS stream_time,
           max(event_ts) FILTER (group_id IS NOT NULL) OVER () AS log_end
    FROM tv_events
    WINDOW in_log_order AS (PARTITION BY log_partition ORDER BY log_offset)
),
judged AS (
    SELECT *,
           CASE WHEN group_id IS NULL THEN 'no_channel'
                WHEN deadline <= stream_time THEN 'late'
                WHEN deadline > log_end THEN 'still_open'
                ELSE 'used' END AS fate
    FROM timed
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY fate, group_id, mac, deadline) AS turn FROM judged)
SELECT date_trunc('hour', event_ts) AS hour_start, count(*) AS n_rows,
       count(*) FILTER (fate = 'no_channel') AS no_channel,
       count(*) FILTER (fate = 'late') AS late,
       count(*) FILTER (fate = 'still_open') AS still_open,
       count(*) FILTER (fate = 'used' AND turn > 1) AS repeats,
       count(*) FILTER (fate = 'used' AND turn = 1) AS counted
FROM numbered
GROUP BY hour_start
