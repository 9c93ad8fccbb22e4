, p AS (
    SELECT item_id,
        CASE WHEN properties IS NULL OR properties = '' THEN []::VARCHAR[] ELSE string_split(properties, '|') END AS l
    FROM item_metadata
),
f AS (
    SELECT item_id,
        CAST(list_contains(l, 'Satisfactory Rating') AS INTEGER) AS r6,
        CAST(list_contains(l, 'Good Rating') AS INTEGER) AS r7,
        CAST(list_contains(l, 'Very Good Rating') AS INTEGER) AS r8,
        CAST(list_contains(l, 'Excellent Rating') AS INTEGER) AS r9,
        CASE WHEN list_contains(l, '5 Star') THEN 5 WHEN list_contains(l, '4 Star') THEN 4
             WHEN list_contains(l, '3 Star') THEN 3 WHEN list_contains(l, '2 Star') THEN 2
             WHEN list_contains(l, '1 Star') THEN 1 ELSE -1 END AS star
    FROM p
),
s AS (
    SELECT *, [6 * r6, 7 * r7, 8 * r8, 9 * r9] AS v FROM f
),
b AS (
    SELECT *, list_position(list_transform(v, lambda x: x > 0), true) AS lo,
           5 - list_position(list_reverse(list_transform(v, lambda x: x > 0)), true) AS hi
    FROM s
)
SELECT item_id, r6, r7, r8, r9,
    CASE WHEN lo IS NULL OR lo = 0 THEN -1.0 ELSE list_sum(v[lo:hi]) / (hi - lo + 1) END AS rating,
    star
FROM b
