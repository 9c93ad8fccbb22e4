SELECT reference, count(DISTINCT session_id) AS sessions
FROM marked WHERE action_type = 'clickout item' AND reference IS NOT NULL
GROUP BY reference
