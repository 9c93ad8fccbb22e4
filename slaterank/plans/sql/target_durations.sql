, d AS (
    SELECT t.session_id, t.step,
        t."timestamp" - (SELECT l."timestamp" FROM log l WHERE l.session_id = t.session_id ORDER BY l.step LIMIT 1) AS session_seconds,
        t."timestamp" - (SELECT l."timestamp" FROM log l WHERE l.session_id = t.session_id AND l.city = t.city ORDER BY l.step LIMIT 1) AS step_seconds
    FROM targets t
)
SELECT session_id, step, session_seconds, step_seconds,
       ((session_seconds % 86400) + 86400) % 86400 AS session_duration,
       ((step_seconds % 86400) + 86400) % 86400 AS step_duration
FROM d
