, k AS (
    SELECT reference, count(*) AS n FROM hist
    WHERE action_type = 'clickout item' AND reference IS NOT NULL GROUP BY reference
),
c AS (
    SELECT c.*, coalesce(k.n, 0) AS cocntall FROM cands c LEFT JOIN k ON k.reference = c.impression
),
z AS (
    SELECT *, avg(cocntall) OVER g AS cocntall_mean, stddev_samp(cocntall) OVER g AS cocntall_std,
           min(cocntall) OVER g = max(cocntall) OVER g AS flat
    FROM c WINDOW g AS (PARTITION BY session_id, step)
)
SELECT session_id, step, position, cocntall, cocntall_mean, cocntall_std,
    CASE WHEN flat OR cocntall_std IS NULL THEN NULL ELSE (cocntall - cocntall_mean) / cocntall_std END AS cocntall_norm
FROM z
