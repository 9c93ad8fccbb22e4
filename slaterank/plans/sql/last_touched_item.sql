, prev AS (
    SELECT t.session_id, t.step,
        (SELECT h.reference FROM hist h WHERE h.session_id = t.session_id AND h.step < t.step
           AND h.action_type IN ('clickout item', 'interaction item rating', 'interaction item info',
                                 'interaction item image', 'interaction item deals', 'search for item')
         ORDER BY h.step DESC LIMIT 1) AS ref,
        (SELECT h."timestamp" FROM hist h WHERE h.session_id = t.session_id AND h.step < t.step
           AND h.action_type IN ('clickout item', 'interaction item rating', 'interaction item info',
                                 'interaction item image', 'interaction item deals', 'search for item')
         ORDER BY h.step DESC LIMIT 1) AS ts
    FROM targets t
),
c AS (
    SELECT c.*, coalesce(p.ref, '-1') AS last_reference, coalesce(p.ts, -1) AS last_timestamp,
           CAST(c.impression = coalesce(p.ref, '-1') AS INTEGER) AS is_last
    FROM cands c JOIN prev p USING (session_id, step)
),
e AS (
    SELECT *, CASE WHEN max(is_last) OVER (PARTITION BY session_id, step) = 1
                   THEN "timestamp" - last_timestamp END AS elapsed_time_between_is_last
    FROM c
)
SELECT session_id, step, position, last_reference, last_timestamp, is_last,
       elapsed_time_between_is_last, elapsed_time_between_is_last * position / n_imps AS etbil_x_pr
FROM e
