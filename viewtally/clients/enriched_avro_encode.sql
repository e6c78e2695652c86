-- The enriched events as framed Avro messages; this covers values below one megabyte.
WITH latest AS (
    SELECT * FROM client_log
    WHERE record_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY log_offset DESC, log_partition DESC) = 1
),
clients AS (SELECT * FROM latest WHERE client IS NOT NULL)
SELECT e.log_partition, e.log_offset, e.record_key,
       '000000002a' || array_to_string(list_transform([c.client.mac, e.mac, c.client.client_id], lambda field:
           CASE WHEN field IS NULL THEN '00'
                WHEN strlen(field) < 64 THEN printf('02%02x', strlen(field) * 2)
                WHEN strlen(field) < 8192 THEN printf('02%02x%02x', strlen(field) % 64 * 2 + 128, strlen(field) // 64)
                ELSE printf('02%02x%02x%02x', strlen(field) % 64 * 2 + 128, strlen(field) // 64 % 128 + 128,
                            strlen(field) // 8192)
           END || coalesce(lower(hex(encode(field))), '')), '') AS message_hex
FROM tv_events e JOIN clients c ON c.record_key = e.mac
WHERE e.record_key IS NOT NULL
