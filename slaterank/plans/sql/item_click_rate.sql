, c AS (
    SELECT reference AS item, count(*) AS clicks FROM hist
    WHERE action_type = 'clickout item' AND reference IS NOT NULL GROUP BY reference
)
SELECT item, clicks, clicks / (SELECT count(*) FROM c) AS ctrbyitem FROM c
