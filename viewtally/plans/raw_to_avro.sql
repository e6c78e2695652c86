-- The raw events that decode, as framed Avro messages; this covers values below one megabyte.
WITH typed_events AS (
    SELECT log_partition, log_offset,
           json_extract_string(document, '$.groupId') AS group_id,
           json_extract_string(document, '$.mac') AS mac
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS document FROM tv_event_json)
    WHERE json_type(document, '$.groupId') NOT IN ('NULL', 'OBJECT', 'ARRAY')
      AND json_type(document, '$.mac') NOT IN ('NULL', 'OBJECT', 'ARRAY')
)
SELECT log_partition, log_offset, mac AS record_key,
       '0000000029' || array_to_string(list_transform([group_id, mac], lambda field:
           CASE WHEN strlen(field) < 64 THEN printf('02%02x', strlen(field) * 2)
                WHEN strlen(field) < 8192 THEN printf('02%02x%02x', strlen(field) % 64 * 2 + 128, strlen(field) // 64)
                ELSE printf('02%02x%02x%02x', strlen(field) % 64 * 2 + 128, strlen(field) // 64 % 128 + 128,
                            strlen(field) // 8192)
           END || lower(hex(encode(field)))), '') AS message_hex
FROM typed_events
