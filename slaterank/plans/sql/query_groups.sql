SELECT session_id, step,
       CASE WHEN is_train = 0 THEN 'test' WHEN "timestamp" < 1541408400 THEN 'fit' ELSE 'validation' END AS split,
       coalesce(len(string_split(impressions, '|')), 0) AS n_candidates
FROM targets
