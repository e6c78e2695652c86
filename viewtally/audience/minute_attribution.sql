-- Devices per channel and minute, each credited to the channel it showed longest.
WITH spans AS (
    SELECT mac, group_id AS channel, event_ts AS since,
           least(lead(event_ts) OVER (PARTITION BY mac ORDER BY event_ts, log_partition, log_offset),
                 event_ts + INTERVAL 60 SECOND) AS until
    FROM (SELECT DISTINCT * FROM tv_events WHERE mac IS NOT NULL)
),
shown AS (
    SELECT mac, channel, date_trunc('minute', since) + to_minutes(ahead) AS minute,
           greatest(0, epoch_us(least(until, minute + INTERVAL 1 MINUTE)) - epoch_us(greatest(since, minute))) AS time
    FROM spans, range(2) steps(ahead)
    WHERE channel IS NOT NULL
),
credits AS (
    SELECT mac, minute, channel
    FROM shown
    GROUP BY mac, minute, channel
    HAVING sum(time) > 0
    QUALIFY row_number() OVER (PARTITION BY mac, minute ORDER BY sum(time) DESC, channel) = 1
)
SELECT channel, minute AS window_start, count(*) AS audience FROM credits GROUP BY ALL
