, firsts AS (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY step) AS rn FROM marked
)
SELECT reference AS item, count(*) AS nosearch_cnt
FROM firsts
WHERE rn = 1 AND is_y = 0 AND action_type = 'clickout item' AND reference IS NOT NULL
GROUP BY reference
