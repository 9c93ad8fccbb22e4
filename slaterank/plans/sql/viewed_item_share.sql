, refs AS (
    SELECT session_id, reference FROM marked
    WHERE action_type <> 'clickout item' AND regexp_full_match(reference, '[0-9]+')
),
tot AS (SELECT session_id, count(*) AS n FROM refs GROUP BY session_id),
per AS (SELECT session_id, reference, count(*) AS k FROM refs GROUP BY session_id, reference)
SELECT c.session_id, c.step, c.position, coalesce(p.k / t.n, 0.0) AS precnt_ratio
FROM cands c LEFT JOIN tot t USING (session_id)
LEFT JOIN per p ON p.session_id = c.session_id AND p.reference = c.impression
