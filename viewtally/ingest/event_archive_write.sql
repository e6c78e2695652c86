-- What the archive holds per day and channel: each record once.
SELECT event_ts::DATE AS event_day, group_id AS record_key, count(*) AS n_records,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM (SELECT DISTINCT * FROM tv_events)
GROUP BY 1, 2
