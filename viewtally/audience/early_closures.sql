-- The records that closed a window on records which had arrived before its deadline.
WITH used AS (
    SELECT *,
           time_bucket(INTERVAL 1 MINUTE, event_ts) + INTERVAL 65 SECOND AS deadline,
           max(event_ts) OVER (PARTITION BY log_partition ORDER BY log_offset) AS stream_time
    FROM (SELECT DISTINCT * FROM tv_events WHERE group_id IS NOT NULL)
),
dropped AS (
    SELECT victim.log_partition, victim.group_id, min(closer.log_offset) AS log_offset
    FROM used victim
    JOIN used closer ON closer.log_partition = victim.log_partition AND closer.event_ts >= victim.deadline
    WHERE victim.deadline <= victim.stream_time AND victim.arrived_at < victim.deadline
    GROUP BY victim.log_partition, victim.log_offset, victim.group_id
)
SELECT log_partition, log_offset, event_ts, mac,
       floor((epoch_us(event_ts) - epoch_us(arrived_at)) / 1000)::BIGINT AS ahead_ms,
       count(*) AS dropped_events, count(DISTINCT dropped.group_id) AS channels
FROM dropped JOIN used USING (log_partition, log_offset)
GROUP BY ALL
