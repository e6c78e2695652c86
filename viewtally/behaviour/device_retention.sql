-- Active devices per cohort and day.
WITH days AS (SELECT DISTINCT mac, event_ts::DATE AS day FROM tv_events WHERE mac IS NOT NULL),
cohorts AS (
    SELECT mac, min(day) AS cohort_day, count(*) OVER (PARTITION BY min(day)) AS cohort_size FROM days GROUP BY mac
)
SELECT cohort_day, (day - cohort_day)::INT AS day_number, count(*) AS active_devices, cohort_size,
       count(*) / cohort_size AS retention
FROM days JOIN cohorts USING (mac)
GROUP BY cohort_day, day, cohort_size
