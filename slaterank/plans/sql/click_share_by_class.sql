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
, k AS (
    SELECT reference AS item, count(*) AS n FROM hist
    WHERE action_type = 'clickout item' AND reference IS NOT NULL GROUP BY reference
),
kc AS (
    SELECT k.item, k.n, coalesce(c.star, -1) AS star, coalesce(c.rating, -1.0) AS rating
    FROM k LEFT JOIN classes c USING (item)
),
tot AS (SELECT star, rating, sum(n) AS total FROM kc GROUP BY star, rating)
SELECT c.session_id, c.step, c.position, coalesce(cl.star, -1) AS star, coalesce(cl.rating, -1.0) AS rating,
    coalesce(kc.n / tot.total, 0.0) AS ctrbyprops
FROM cands c LEFT JOIN classes cl ON cl.item = c.impression
LEFT JOIN kc ON kc.item = c.impression
LEFT JOIN tot ON tot.star = kc.star AND tot.rating = kc.rating
