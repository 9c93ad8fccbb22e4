, clicked AS (
    SELECT DISTINCT session_id, reference FROM hist WHERE action_type = 'clickout item' AND reference IS NOT NULL
),
prev AS (
    SELECT t.session_id, t.step,
        coalesce((SELECT h.reference FROM hist h WHERE h.session_id = t.session_id AND h.step < t.step
           AND h.action_type IN ('clickout item', 'interaction item rating', 'interaction item info',
                                 'interaction item image', 'interaction item deals', 'search for item')
         ORDER BY h.step DESC LIMIT 1), '-1') AS last_reference
    FROM targets t
),
scored AS (
    SELECT c.*, 2 * CAST(c.impression = p.last_reference AS INTEGER) + CAST(k.reference IS NOT NULL AS INTEGER) AS s,
        CASE WHEN c.is_train = 0 THEN 'test' WHEN c."timestamp" < 1541408400 THEN 'fit' ELSE 'validation' END AS split
    FROM cands c JOIN prev p USING (session_id, step)
    LEFT JOIN clicked k ON k.session_id = c.session_id AND k.reference = c.impression
)
, hit AS (
    SELECT session_id, step, min(position) AS cpos FROM scored
    WHERE is_train = 1 AND impression = reference GROUP BY session_id, step
),
rr AS (
    SELECT t.session_id, t.step, t.split,
        CASE WHEN h.cpos IS NULL THEN 1.0 ELSE 1.0 / (1
            + (SELECT count(*) FROM scored o WHERE o.session_id = t.session_id AND o.step = t.step
                 AND (o.s > x.s OR (o.s = x.s AND o.position < x.position)))) END AS rr
    FROM (SELECT session_id, step, CASE WHEN is_train = 0 THEN 'test' WHEN "timestamp" < 1541408400 THEN 'fit' ELSE 'validation' END AS split FROM targets WHERE is_train = 1) t
    LEFT JOIN hit h USING (session_id, step)
    LEFT JOIN scored x ON x.session_id = t.session_id AND x.step = t.step AND x.position = h.cpos
)
SELECT split, count(*) AS targets, avg(rr) AS mrr FROM rr GROUP BY split
