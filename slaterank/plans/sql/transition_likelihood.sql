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
)
SELECT reference, last_reference, n, n / sum(n) OVER (PARTITION BY reference) AS likelihood FROM pairs
