-- The addresses with at least 0.5% of a day's rows.
SELECT event_ts::DATE AS event_day, mac, count(*) AS rows_estimate,
       (sum(count(*)) OVER (PARTITION BY event_day))::BIGINT AS day_rows
FROM tv_events
WHERE mac IS NOT NULL
GROUP BY event_day, mac
QUALIFY rows_estimate * 200 >= day_rows
