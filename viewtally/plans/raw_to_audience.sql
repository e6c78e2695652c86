-- Final minute audiences of the raw events that decode.
WITH typed_events AS (
    SELECT log_partition, log_offset, event_ts, record_key, document,
           json_extract_string(document, '$.groupId') AS group_id,
           json_extract_string(document, '$.mac') AS mac
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS document FROM tv_event_json)
    WHERE json_type(document, '$.groupId') NOT IN ('NULL', 'OBJECT', 'ARRAY')
      AND json_type(document, '$.mac') NOT IN ('NULL', 'OBJECT', 'ARRAY')
),
timed AS (
    SELECT *,
           time_bucket(INTERVAL 1 MINUTE, event_ts) AS window_start,
           window_start + INTERVAL 1 MINUTE AS window_end,
           max(event_ts) OVER (PARTITION BY log_partition ORDER BY log_offset
                               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
    FROM typed_events
),
judged AS (
    SELECT *,
           coalesce(window_end + INTERVAL 5 SECOND <= stream_time, false) AS late,
           window_end + INTERVAL 5 SECOND <= (SELECT max(event_ts) FROM timed) AS closed
    FROM timed
)
SELECT group_id AS channel, window_start, window_end, count(DISTINCT (mac, 0)) AS audience
FROM judged
WHERE closed AND NOT late
GROUP BY ALL
