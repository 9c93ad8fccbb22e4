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
, lists AS (
    SELECT session_id, step, user_id,
        string_agg(impression, ' ' ORDER BY s DESC, position) AS item_recommendations
    FROM scored WHERE is_train = 0 GROUP BY session_id, step, user_id
)
SELECT t.user_id, t.session_id, t."timestamp", t.step, l.item_recommendations
FROM submission_template t LEFT JOIN lists l USING (user_id, session_id, step)
