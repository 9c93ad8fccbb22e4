, k AS (
    SELECT reference, count(*) AS n FROM hist
    WHERE action_type = 'clickout item' AND reference IS NOT NULL GROUP BY reference
),
lists AS (
    SELECT c.session_id, c.step, c.user_id,
        string_agg(c.impression, ' ' ORDER BY coalesce(k.n, 0) DESC, c.position) AS item_recommendations
    FROM cands c LEFT JOIN k ON k.reference = c.impression
    WHERE c.is_train = 0 GROUP BY c.session_id, c.step, c.user_id
)
SELECT t.user_id, t.session_id, t."timestamp", t.step, l.item_recommendations
FROM submission_template t LEFT JOIN lists l USING (user_id, session_id, step)
