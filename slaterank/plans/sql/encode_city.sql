, firsts AS (
    SELECT city, min((1 - is_train, "timestamp", session_id, step)) AS first_seen
    FROM log GROUP BY city
)
SELECT city, CAST(row_number() OVER (ORDER BY first_seen) - 1 AS INTEGER) AS city_id FROM firsts
