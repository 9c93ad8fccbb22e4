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
f AS (
    SELECT c.session_id, c.step, c.position,
        CAST(k.reference IS NOT NULL AS INTEGER) AS co, CAST(c.impression = p.last_reference AS INTEGER) AS il
    FROM cands c JOIN prev p USING (session_id, step)
    LEFT JOIN clicked k ON k.session_id = c.session_id AND k.reference = c.impression
),
n AS (
    SELECT a.session_id, a.step, a.position,
        coalesce(max(b.co) FILTER (WHERE b.position = a.position - 1), 0) AS clickouted_u1,
        coalesce(max(b.co) FILTER (WHERE b.position = a.position - 2), 0) AS clickouted_u2,
        coalesce(max(b.co) FILTER (WHERE b.position = a.position - 3), 0) AS clickouted_u3,
        coalesce(max(b.co) FILTER (WHERE b.position = a.position - 4), 0) AS clickouted_u4,
        coalesce(max(b.co) FILTER (WHERE b.position = a.position - 5), 0) AS clickouted_u5,
        coalesce(max(b.co) FILTER (WHERE b.position = a.position + 1), 0) AS clickouted_up1,
        coalesce(max(b.co) FILTER (WHERE b.position = a.position + 2), 0) AS clickouted_up2,
        coalesce(max(b.il) FILTER (WHERE b.position = a.position - 1), 0) AS is_last_u1,
        coalesce(max(b.il) FILTER (WHERE b.position = a.position - 2), 0) AS is_last_u2,
        coalesce(max(b.il) FILTER (WHERE b.position = a.position - 3), 0) AS is_last_u3,
        coalesce(max(b.il) FILTER (WHERE b.position = a.position - 4), 0) AS is_last_u4,
        coalesce(max(b.il) FILTER (WHERE b.position = a.position - 5), 0) AS is_last_u5,
        coalesce(max(b.il) FILTER (WHERE b.position = a.position + 1), 0) AS is_last_up1,
        coalesce(max(b.il) FILTER (WHERE b.position = a.position + 2), 0) AS is_last_up2
    FROM f a JOIN f b ON a.session_id = b.session_id AND a.step = b.step
        AND b.position BETWEEN a.position - 5 AND a.position + 2
    GROUP BY a.session_id, a.step, a.position
)
SELECT *,
    clickouted_u1 + clickouted_u2 + clickouted_u3 + clickouted_u4 + clickouted_u5 + clickouted_up1 + clickouted_up2 AS clickouted_sum,
    is_last_u1 + is_last_u2 + is_last_u3 + is_last_u4 + is_last_u5 + is_last_up1 + is_last_up2 AS is_last_sum
FROM n
