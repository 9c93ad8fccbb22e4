, prev AS (
    SELECT session_id, step, lag(reference, 2) OVER (PARTITION BY session_id ORDER BY step) AS r2 FROM marked
)
SELECT c.session_id, c.step, c.position, coalesce(p.r2, '-1') AS last_last_reference,
       CAST(c.impression = coalesce(p.r2, '-1') AS INTEGER) AS is_last_last
FROM cands c JOIN prev p USING (session_id, step)
