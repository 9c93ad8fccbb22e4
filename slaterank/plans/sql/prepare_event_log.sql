SELECT user_id, session_id, step, "timestamp", to_timestamp("timestamp") AT TIME ZONE 'UTC' AS event_time,
    action_type, reference, platform, city, device, current_filters,
    string_split(impressions, '|') AS impression_list,
    list_transform(string_split(prices, '|'), lambda p: TRY_CAST(p AS BIGINT)) AS price_list,
    is_train, is_y,
    CASE WHEN impressions IS NULL AND prices IS NULL THEN 1
         WHEN coalesce(len(string_split(impressions, '|')), -1) <> coalesce(len(string_split(prices, '|')), -1) THEN 0
         WHEN list_bool_or(list_transform(string_split(prices, '|'), lambda p: TRY_CAST(p AS BIGINT) IS NULL)) THEN 0
         ELSE 1 END AS valid_slate
FROM marked
