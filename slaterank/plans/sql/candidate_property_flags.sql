, props AS (
    SELECT CAST(item_id AS VARCHAR) AS item, unnest(string_split(properties, '|')) AS property
    FROM item_metadata WHERE properties IS NOT NULL AND properties <> ''
),
cov AS (
    SELECT property FROM props GROUP BY property
    HAVING count(*) / (SELECT count(*) FROM item_metadata) >= 0.2
),
sel AS (
    SELECT property FROM cov
    UNION
    SELECT unnest(['1 Star', '2 Star', '3 Star', '4 Star', '5 Star', 'Satisfactory Rating', 'Good Rating',
                   'Very Good Rating', 'Excellent Rating', 'Business Centre', 'Business Hotel', 'Conference Rooms'])
),
cnt AS (SELECT item, property, count(*) AS k FROM props GROUP BY item, property)
SELECT c.session_id, c.step, c.position, s.property, CAST(coalesce(cnt.k, 0) AS INTEGER) AS value
FROM cands c CROSS JOIN sel s
LEFT JOIN cnt ON cnt.item = c.impression AND cnt.property = s.property
