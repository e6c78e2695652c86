-- The first raw event per payload and minute, and every one without a payload or far from its arrival.
SELECT log_partition, log_offset, event_ts, arrived_at, record_key, payload
FROM (SELECT *, payload IS NOT NULL AND abs(epoch_us(event_ts) - epoch_us(arrived_at)) <= 300000000 AS remembered
      FROM tv_event_json)
QUALIFY NOT remembered
     OR row_number() OVER (PARTITION BY remembered, payload, time_bucket(INTERVAL 1 MINUTE, event_ts)
                           ORDER BY arrived_at, log_partition, log_offset) = 1
