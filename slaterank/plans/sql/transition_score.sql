, seq AS (
    SELECT *, lag(action_type) OVER w AS pa, lag(reference) OVER w AS pr
    FROM marked WINDOW w AS (PARTITION BY session_id ORDER BY step)
),
pairs AS (
    SELECT reference, pr AS last_reference, count(*) AS n
    FROM seq
    WHERE is_y = 0 AND action_type = 'clickout item' AND reference IS NOT NULL AND pr IS NOT NULL
      AND pa IN ('clickout item', 'interaction item rating', 'interaction item info',
                 'interaction item image', 'interaction item deals', 'search for item')
    GROUP BY reference, pr
),
lk AS (SELECT *, n / sum(n) OVER (PARTITION BY reference) AS likelihood FROM pairs),
prev AS (
    SELECT t.session_id, t.step,
        coalesce((SELECT h.reference FROM hist h WHERE h.session_id = t.session_id AND h.step < t.step
           AND h.action_type IN ('clickout item', 'interaction item rating', 'interaction item info',
                                 'interaction item image', 'interaction item deals', 'search for item')
         ORDER BY h.step DESC LIMIT 1), '-1') AS last_reference
    FROM targets t
)
SELECT c.session_id, c.step, c.position, coalesce(lk.likelihood, 0.0) AS bayes_li
FROM cands c JOIN prev p USING (session_id, step)
LEFT JOIN lk ON lk.reference = c.impression AND lk.last_reference = p.last_reference
