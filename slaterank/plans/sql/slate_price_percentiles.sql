, shown AS (
    SELECT l.city, CAST(to_timestamp(l."timestamp") AT TIME ZONE 'UTC' AS DATE) AS day,
           TRY_CAST(string_split(l.prices, '|')[u.ord] AS BIGINT) AS price
    FROM log l, unnest(string_split(l.impressions, '|')) WITH ORDINALITY AS u(item, ord)
    WHERE l.action_type = 'clickout item'
),
market AS (SELECT city, day, price, count(*) AS n FROM shown WHERE price IS NOT NULL GROUP BY ALL),
c AS (SELECT *, CAST(to_timestamp("timestamp") AT TIME ZONE 'UTC' AS DATE) AS day FROM cands),
in_slate AS (
    SELECT a.session_id, a.step, a.position,
           (count(*) FILTER (b.price < a.price) + count(*) FILTER (b.price = a.price) / 2.0) / count(*) AS share
    FROM c a JOIN c b ON a.session_id = b.session_id AND a.step = b.step
    WHERE a.price IS NOT NULL AND b.price IS NOT NULL
    GROUP BY ALL
),
in_market AS (
    SELECT a.city, a.day, a.price,
           (sum(CASE WHEN b.price < a.price THEN b.n ELSE 0 END) + max(a.n) / 2.0) / sum(b.n) AS share
    FROM market a JOIN market b ON a.city = b.city AND a.day = b.day
    GROUP BY ALL
)
SELECT c.session_id, c.step, c.position, s.share AS slate_percentile, m.share AS city_day_percentile
FROM c LEFT JOIN in_slate s USING (session_id, step, position)
LEFT JOIN in_market m ON c.city = m.city AND c.day = m.day AND c.price = m.price
