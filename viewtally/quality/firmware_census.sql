-- Records, rejects and boxes per model and firmware.
WITH objects AS (
    SELECT *,
           CASE WHEN json_type(document, '$.shw') = 'VARCHAR' THEN json_extract_string(document, '$.shw') END AS model,
           CASE WHEN json_type(document, '$.sfw') = 'VARCHAR'
                THEN json_extract_string(document, '$.sfw') END AS firmware,
           CASE WHEN json_type(document, '$.mac') = 'VARCHAR' THEN json_extract_string(document, '$.mac') END AS device,
           json_type(document, '$.groupId') NOT IN ('NULL', 'OBJECT', 'ARRAY')
               AND json_type(document, '$.mac') NOT IN ('NULL', 'OBJECT', 'ARRAY') AS accepted
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload END AS document FROM tv_event_json)
    WHERE json_type(document) = 'OBJECT'
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY device ORDER BY event_ts DESC, log_partition DESC, log_offset DESC) AS age
    FROM objects
)
SELECT model, firmware, count(*) AS n_records, count(*) FILTER (accepted IS NOT TRUE) AS n_rejected,
       count(DISTINCT device) AS n_devices, count(device) FILTER (age = 1) AS n_current
FROM ranked
GROUP BY ALL
