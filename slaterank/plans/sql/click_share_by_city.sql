, k AS (
    SELECT city, reference, count(*) AS n FROM hist
    WHERE action_type = 'clickout item' AND reference IS NOT NULL GROUP BY city, reference
),
tot AS (SELECT city, sum(n) AS total FROM k GROUP BY city),
s AS (
    SELECT c.session_id, c.step, c.position, coalesce(k.n / tot.total, 0.0) AS ctrbycity
    FROM cands c LEFT JOIN k ON k.city = c.city AND k.reference = c.impression
    LEFT JOIN tot ON tot.city = c.city
)
SELECT session_id, step, position, ctrbycity,
    rank() OVER (PARTITION BY session_id, step ORDER BY ctrbycity DESC)
    + (count(*) OVER (PARTITION BY session_id, step, ctrbycity) - 1) / 2.0 AS ctrbycity_rank
FROM s
