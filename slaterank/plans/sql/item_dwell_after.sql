, seq AS (
    SELECT *, lead("timestamp") OVER (PARTITION BY session_id ORDER BY step) - "timestamp" AS gap
    FROM marked
)
SELECT reference AS item, avg(gap) AS next_elapsed_time,
       avg(gap) FILTER (WHERE action_type = 'clickout item') AS next_elapsed_time_byco
FROM seq
WHERE is_y = 0 AND reference IS NOT NULL AND gap IS NOT NULL
  AND action_type IN ('clickout item', 'interaction item rating', 'interaction item info',
                      'interaction item image', 'interaction item deals', 'search for item')
GROUP BY reference
