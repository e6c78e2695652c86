-- The devices that two channels share.
WITH viewers AS (
    SELECT *, count(*) OVER (PARTITION BY channel) AS reach
    FROM (SELECT DISTINCT group_id AS channel, mac FROM tv_events WHERE group_id IS NOT NULL AND mac IS NOT NULL)
)
SELECT a.channel AS channel_a, b.channel AS channel_b, count(*) AS shared, a.reach AS reach_a, b.reach AS reach_b,
       count(*) / (a.reach + b.reach - count(*)) AS jaccard
FROM viewers a JOIN viewers b ON a.mac = b.mac AND a.channel < b.channel
GROUP BY a.channel, b.channel, a.reach, b.reach
