SELECT item_id,
    CASE WHEN properties IS NULL OR properties = '' THEN []::VARCHAR[] ELSE string_split(properties, '|') END AS property_list,
    CAST(CASE WHEN properties IS NULL OR properties = '' THEN 0 ELSE len(string_split(properties, '|')) END AS INTEGER) AS n_props
FROM item_metadata
