, k AS (
    SELECT platform, reference, count(*) AS n FROM hist
    WHERE action_type = 'clickout item' AND reference IS NOT NULL GROUP BY platform, reference
),
tot AS (SELECT platform, sum(n) AS total FROM k GROUP BY platform),
s AS (
    SELECT c.session_id, c.step, c.position, coalesce(k.n / tot.total, 0.0) AS ctrbyplatform
    FROM cands c LEFT JOIN k ON k.platform = c.platform AND k.reference = c.impression
    LEFT JOIN tot ON tot.platform = c.platform
)
SELECT session_id, step, position, ctrbyplatform,
    rank() OVER (PARTITION BY session_id, step ORDER BY ctrbyplatform DESC)
    + (count(*) OVER (PARTITION BY session_id, step, ctrbyplatform) - 1) / 2.0 AS ctrbyplatform_rank
FROM s
