-- The raw events that decode, keyed by device.
WITH typed_events AS (
    SELECT log_partition, log_offset, event_ts, record_key, document,
           json_extract_string(document, '$.groupId') AS group_id,
           json_extract_string(document, '$.mac') AS mac
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS document FROM tv_event_json)
    WHERE json_type(document, '$.groupId') NOT IN ('NULL', 'OBJECT', 'ARRAY')
      AND json_type(document, '$.mac') NOT IN ('NULL', 'OBJECT', 'ARRAY')
)
SELECT log_partition, log_offset, event_ts, mac AS record_key, group_id, mac FROM typed_events
