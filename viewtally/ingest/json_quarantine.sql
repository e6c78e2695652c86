-- The raw records that do not decode, with their first fault.
WITH raw AS (
    SELECT 'tv_event_json' AS source, 'groupId' AS name, * FROM tv_event_json
    UNION ALL BY NAME
    SELECT 'client_json' AS source, 'clientId' AS name, * FROM client_json
),
typed AS (
    SELECT *,
           CASE WHEN json_valid(payload) THEN payload END AS document,
           json_type(document, '$.' || name) AS first_type,
           json_type(document, '$.mac') AS mac_type
    FROM raw
)
SELECT source, log_partition, log_offset,
       CASE WHEN document IS NULL THEN 'malformed'
            WHEN first_type IS NULL THEN 'missing:' || name
            WHEN first_type = 'NULL' THEN 'null:' || name
            WHEN first_type IN ('OBJECT', 'ARRAY') THEN 'not_scalar:' || name
            WHEN mac_type IS NULL THEN 'missing:mac'
            WHEN mac_type = 'NULL' THEN 'null:mac'
            WHEN mac_type IN ('OBJECT', 'ARRAY') THEN 'not_scalar:mac'
       END AS reason,
       payload
FROM typed
WHERE reason IS NOT NULL
