, seen AS (
    SELECT reference AS item, "timestamp", 1 AS click FROM hist
    WHERE action_type = 'clickout item' AND reference IS NOT NULL
    UNION ALL
    SELECT unnest(string_split(impressions, '|')), "timestamp", 0 FROM log WHERE action_type = 'clickout item'
),
daily AS (
    SELECT item, CAST(to_timestamp("timestamp") AT TIME ZONE 'UTC' AS DATE) AS day,
           sum(click) AS clicks, count(*) - sum(click) AS impressions
    FROM seen GROUP BY ALL
)
SELECT a.item, a.day, a.clicks, a.impressions,
       sum(b.clicks) / 3.0 AS clicks_avg_3d, sum(b.impressions) / 3.0 AS impressions_avg_3d
FROM daily a JOIN daily b ON a.item = b.item AND b.day BETWEEN a.day - 2 AND a.day
GROUP BY ALL
