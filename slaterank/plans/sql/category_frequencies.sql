, vals AS (
    SELECT 'city' AS attribute, city AS value FROM log
    UNION ALL SELECT 'platform', platform FROM log
    UNION ALL SELECT 'country_name',
        trim(CASE WHEN strpos(city, ',') > 0 THEN city[length(city) - strpos(reverse(city), ',') + 2:] ELSE city END)
    FROM log
)
SELECT attribute, value, count(*) AS "rows", count(*) / (SELECT count(*) FROM log) AS share
FROM vals GROUP BY attribute, value
