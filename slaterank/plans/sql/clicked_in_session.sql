, clicked AS (
    SELECT DISTINCT session_id, reference FROM hist WHERE action_type = 'clickout item' AND reference IS NOT NULL
)
SELECT c.session_id, c.step, c.position, CAST(k.reference IS NOT NULL AS INTEGER) AS clickouted
FROM cands c LEFT JOIN clicked k ON k.session_id = c.session_id AND k.reference = c.impression
