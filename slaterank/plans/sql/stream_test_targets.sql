SELECT DISTINCT session_id, step, user_id, "timestamp", city, platform, device,
    CAST(len(string_split(impressions, '|')) AS INTEGER) AS n_imps
FROM test_log WHERE action_type = 'clickout item' AND reference IS NULL
