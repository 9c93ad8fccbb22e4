SELECT session_id, step, position, impression, price, n_imps,
       position + 1 AS pos, position / n_imps AS pos_rate,
       CASE WHEN is_train = 1 AND impression = reference THEN 1 ELSE 0 END AS clicked,
       is_train
FROM cands
