-- The top-level members of the raw feeds and their types.
WITH raw AS (
    SELECT 'tv_event_json' AS source, * FROM tv_event_json
    UNION
    SELECT 'client_json', * FROM client_json
),
objects AS (
    SELECT *, count(*) OVER (PARTITION BY source) AS total
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS document FROM raw)
    WHERE json_type(document) = 'OBJECT'
),
members AS (
    SELECT source, event_ts, total, m.key AS member,
           CASE WHEN m.type = 'VARCHAR' THEN 'string'
                WHEN m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(m.type) END AS json_type
    FROM objects, json_each(document) m
    QUALIFY row_number() OVER (PARTITION BY source, log_partition, log_offset, m.key ORDER BY m.id DESC) = 1
)
SELECT source, member, json_type, count(*) AS n_records, count(*) / total AS share,
       min(event_ts) AS first_seen, max(event_ts) AS last_seen
FROM members
GROUP BY source, member, json_type, total
