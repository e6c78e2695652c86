-- The raw client records that decode, under their own key.
WITH typed_clients AS (
    SELECT log_partition, log_offset, event_ts, record_key, document,
           json_extract_string(document, '$.clientId') AS client_id,
           json_extract_string(document, '$.mac') AS mac
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS document FROM client_json)
    WHERE json_type(document, '$.clientId') NOT IN ('NULL', 'OBJECT', 'ARRAY')
      AND json_type(document, '$.mac') NOT IN ('NULL', 'OBJECT', 'ARRAY')
)
SELECT log_partition, log_offset, event_ts, record_key, client_id, mac FROM typed_clients
