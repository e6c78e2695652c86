-- The raw events that decode, with the latest raw client record that does.
WITH typed_events AS (
    SELECT log_partition, log_offset, event_ts, record_key, document,
           json_extract_string(document, '$.groupId') AS group_id,
           json_extract_string(document, '$.mac') AS mac
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS document FROM tv_event_json)
    WHERE json_type(document, '$.groupId') NOT IN ('NULL', 'OBJECT', 'ARRAY')
      AND json_type(document, '$.mac') NOT IN ('NULL', 'OBJECT', 'ARRAY')
),
typed_clients AS (
    SELECT log_partition, log_offset, event_ts, record_key, document,
           json_extract_string(document, '$.clientId') AS client_id,
           json_extract_string(document, '$.mac') AS mac
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS document FROM client_json)
    WHERE json_type(document, '$.clientId') NOT IN ('NULL', 'OBJECT', 'ARRAY')
      AND json_type(document, '$.mac') NOT IN ('NULL', 'OBJECT', 'ARRAY')
),
clients AS (
    SELECT * FROM typed_clients
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY log_offset DESC, log_partition DESC) = 1
)
SELECT e.log_partition, e.log_offset, e.event_ts, c.mac AS clientmac, e.mac AS iptvmac, c.client_id AS clientid
FROM typed_events e JOIN clients c ON c.record_key = e.mac
