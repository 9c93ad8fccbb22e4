, gaps AS (
    SELECT session_id, step, "timestamp" - lag("timestamp") OVER (PARTITION BY session_id ORDER BY step) AS gap
    FROM log
),
pace AS (SELECT session_id, avg(gap) FILTER (WHERE gap > 0) AS step_elapsed_mean FROM gaps GROUP BY session_id)
SELECT t.session_id, t.step, g.gap AS elapsed_time, p.step_elapsed_mean
FROM targets t JOIN gaps g USING (session_id, step) JOIN pace p USING (session_id)
