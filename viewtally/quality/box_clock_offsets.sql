-- Per box, how far its own clock is from its records' timestamps.
WITH readings AS (
    SELECT json_extract_string(document, '$.mac') AS mac,
           try_cast(json_extract_string(document, '$.ts') AS BIGINT) AS clock,
           (epoch_us(event_ts) - (epoch_us(event_ts) % 1000 + 1000) % 1000) // 1000 AS stamped
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload END AS document FROM tv_event_json)
    WHERE json_type(document, '$.mac') = 'VARCHAR' AND json_type(document, '$.ts') = 'VARCHAR'
      AND regexp_full_match(json_extract_string(document, '$.ts'), '-?[0-9]{1,15}')
)
SELECT mac, count(*) AS n_records, min(clock - stamped) AS min_offset_ms,
       list_sort(list(clock - stamped))[(count(*) + 1) // 2] AS median_offset_ms,
       max(clock - stamped) AS max_offset_ms,
       count(*) FILTER (floor(clock / 60000) <> floor(stamped / 60000)) AS n_other_window
FROM readings
GROUP BY mac
