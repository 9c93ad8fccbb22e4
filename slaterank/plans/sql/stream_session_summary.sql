, a AS (SELECT DISTINCT * FROM train_log)
SELECT session_id, count(DISTINCT step) AS n_events, min("timestamp") AS first_ts, max("timestamp") AS last_ts,
    count(*) FILTER (WHERE action_type = 'clickout item') AS n_clickouts,
    max(step) FILTER (WHERE action_type = 'clickout item') AS last_clickout_step,
    count(DISTINCT city) AS n_cities
FROM a GROUP BY session_id
