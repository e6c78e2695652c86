-- One row per set and member.
SELECT DISTINCT set_id, unnest(string_split(rtrim(members, '|'), '|')) AS mac, segment
FROM device_sets
WHERE members = '' OR rtrim(members, '|') <> ''
