-- Devices per channel and minute, with and without the idle ones.
WITH typed_events AS (
    SELECT log_partition, log_offset, event_ts, record_key, document,
           json_extract_string(document, '$.groupId') AS group_id,
           json_extract_string(document, '$.mac') AS mac
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS document FROM tv_event_json)
    WHERE json_type(document, '$.groupId') NOT IN ('NULL', 'OBJECT', 'ARRAY')
      AND json_type(document, '$.mac') NOT IN ('NULL', 'OBJECT', 'ARRAY')
),
flagged AS (
    SELECT *,
           json_extract_string(document, '$.lkp') AS lkp,
           (json_type(document, '$.lkp') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR regexp_full_match(lkp, '[0-9]+'))
               AND try_cast(lkp AS DOUBLE) >= 600000 AS idle
    FROM typed_events
)
SELECT group_id AS channel, date_trunc('minute', event_ts) AS window_start, count(DISTINCT mac) AS audience,
       count(DISTINCT mac) FILTER (idle IS NOT TRUE) AS active_audience
FROM flagged
GROUP BY ALL
