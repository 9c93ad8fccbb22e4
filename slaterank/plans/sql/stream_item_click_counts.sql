, c AS (
    SELECT DISTINCT session_id, step, "timestamp", reference FROM train_log
    WHERE action_type = 'clickout item' AND reference IS NOT NULL
)
SELECT CAST(to_timestamp("timestamp") AT TIME ZONE 'UTC' AS DATE) AS day, reference, count(*) AS clicks
FROM c GROUP BY day, reference
