, t0 AS (SELECT min("timestamp") AS t0 FROM marked WHERE action_type = 'clickout item'),
k AS (
    SELECT CAST(floor((h."timestamp" - t0.t0) / 86400) + 1 AS BIGINT) AS b, reference, count(*) AS n
    FROM hist h, t0 WHERE action_type = 'clickout item' AND reference IS NOT NULL GROUP BY b, reference
),
tot AS (SELECT b, sum(n) AS total FROM k GROUP BY b),
c AS (SELECT c.*, CAST(floor((c."timestamp" - t0.t0) / 86400) + 1 AS BIGINT) AS tsh24 FROM cands c, t0)
SELECT c.session_id, c.step, c.position, c.tsh24, coalesce(k.n / tot.total, 0.0) AS ctrbytsh24
FROM c LEFT JOIN k ON k.b = c.tsh24 AND k.reference = c.impression
LEFT JOIN tot ON tot.b = c.tsh24
