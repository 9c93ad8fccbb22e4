, s AS (
    SELECT DISTINCT session_id, reference FROM hist
    WHERE action_type = 'clickout item' AND reference IS NOT NULL
)
SELECT a.reference AS item, b.reference AS neighbour, count(*) AS n
FROM s a JOIN s b ON a.session_id = b.session_id AND a.reference <> b.reference
GROUP BY a.reference, b.reference
