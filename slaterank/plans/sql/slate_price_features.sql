, s AS (
    SELECT *, avg(price) OVER g AS price_mean, stddev_pop(price) OVER g AS price_std,
           min(price) OVER g = max(price) OVER g AS flat
    FROM cands WINDOW g AS (PARTITION BY session_id, step)
),
n AS (
    SELECT *, CASE WHEN flat THEN NULL ELSE (price - price_mean) / price_std END AS price_norm FROM s
)
SELECT session_id, step, position, price_mean, price_std, price_norm,
    CASE WHEN price_norm IS NULL THEN NULL ELSE
      (SELECT count(*) FROM n m WHERE m.session_id = n.session_id AND m.step = n.step AND m.price > n.price) + 1
      + ((SELECT count(*) FROM n m WHERE m.session_id = n.session_id AND m.step = n.step AND m.price = n.price) - 1) / 2.0
    END AS price_norm_rank
FROM n
