SELECT session_id, step, user_id, "timestamp", reference, platform, city, device,
       current_filters, impressions, prices, is_train
FROM targets
