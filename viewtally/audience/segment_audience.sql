-- The daily reach of each target group on each channel.
WITH days AS (
    SELECT DISTINCT group_id AS channel, mac, event_ts::DATE AS event_day
    FROM tv_events
    WHERE group_id IS NOT NULL AND mac IS NOT NULL
),
members AS (
    SELECT DISTINCT segment, mac
    FROM (SELECT segment, unnest(string_split(members, '|')) AS mac FROM device_sets)
    WHERE segment IS NOT NULL AND mac <> ''
),
sizes AS (SELECT segment, count(*) AS segment_size FROM members GROUP BY ALL)
SELECT segment, channel, event_day, count(*) AS reach, segment_size, count(*) / segment_size AS penetration
FROM days JOIN members USING (mac) JOIN sizes USING (segment)
GROUP BY segment, channel, event_day, segment_size
