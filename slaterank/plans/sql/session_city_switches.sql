, seq AS (
    SELECT session_id, step, city, is_y,
        CASE WHEN city <> lag(city) OVER (PARTITION BY session_id ORDER BY step) THEN 1 ELSE 0 END AS changed,
        first_value(city) OVER (PARTITION BY session_id ORDER BY step) AS first_city
    FROM marked
),
run AS (
    SELECT *, sum(changed) OVER (PARTITION BY session_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS city_switches
    FROM seq
)
SELECT session_id, step, CAST(city_switches AS BIGINT) AS city_switches, CAST(city = first_city AS INTEGER) AS in_first_city
FROM run WHERE is_y = 1
