, props AS (
    SELECT item_id, unnest(string_split(properties, '|')) AS property
    FROM item_metadata WHERE properties IS NOT NULL AND properties <> ''
)
SELECT property, count(*) AS cnt, count(*) / (SELECT count(*) FROM item_metadata) AS coverage
FROM props GROUP BY property
