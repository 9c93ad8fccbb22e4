, p AS (
    SELECT CAST(item_id AS VARCHAR) AS item,
        CASE WHEN properties IS NULL OR properties = '' THEN []::VARCHAR[] ELSE string_split(properties, '|') END AS l
    FROM item_metadata
),
f AS (
    SELECT item,
        [6 * CAST(list_contains(l, 'Satisfactory Rating') AS INTEGER), 7 * CAST(list_contains(l, 'Good Rating') AS INTEGER),
         8 * CAST(list_contains(l, 'Very Good Rating') AS INTEGER), 9 * CAST(list_contains(l, 'Excellent Rating') AS INTEGER)] AS v,
        CASE WHEN list_contains(l, '5 Star') THEN 5 WHEN list_contains(l, '4 Star') THEN 4
             WHEN list_contains(l, '3 Star') THEN 3 WHEN list_contains(l, '2 Star') THEN 2
             WHEN list_contains(l, '1 Star') THEN 1 ELSE -1 END AS star
    FROM p
),
b AS (
    SELECT *, list_position(list_transform(v, lambda x: x > 0), true) AS lo,
           5 - list_position(list_reverse(list_transform(v, lambda x: x > 0)), true) AS hi
    FROM f
),
classes AS (
    SELECT item, star, CASE WHEN lo IS NULL OR lo = 0 THEN -1.0 ELSE list_sum(v[lo:hi]) / (hi - lo + 1) END AS rating
    FROM b
)
, c AS (
    SELECT c.*, coalesce(k.rating, -1.0) AS rating, coalesce(k.star, -1) AS star
    FROM cands c LEFT JOIN classes k ON k.item = c.impression
),
z AS (
    SELECT *,
        avg(price) OVER r AS r_price_mean,
        CASE WHEN count(*) OVER r = 1 THEN 1.0 ELSE stddev_samp(price) OVER r END AS r_price_std,
        count(*) OVER r = 1 OR min(price) OVER r <> max(price) OVER r AS r_ok,
        avg(price) OVER s AS s_price_mean,
        CASE WHEN count(*) OVER s = 1 THEN 1.0 ELSE stddev_samp(price) OVER s END AS s_price_std,
        count(*) OVER s = 1 OR min(price) OVER s <> max(price) OVER s AS s_ok
    FROM c
    WINDOW r AS (PARTITION BY session_id, step, rating), s AS (PARTITION BY session_id, step, star)
)
SELECT session_id, step, position, rating, star,
    r_price_mean, r_price_std, CASE WHEN r_ok THEN (price - r_price_mean) / r_price_std END AS r_price_norm,
    s_price_mean, s_price_std, CASE WHEN s_ok THEN (price - s_price_mean) / s_price_std END AS s_price_norm
FROM z
