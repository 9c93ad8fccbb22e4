, props AS (
    SELECT item_id, unnest(string_split(properties, '|')) AS property
    FROM item_metadata WHERE properties IS NOT NULL AND properties <> ''
)
SELECT item_id, property, CAST(count(*) AS INTEGER) AS cnt FROM props GROUP BY item_id, property
