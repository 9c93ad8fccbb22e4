, earlier AS (
    SELECT t.session_id, t.step, t."timestamp" AS at, l.session_id AS other, l."timestamp" AS seen,
           l.action_type, l.reference
    FROM targets t JOIN log l
      ON l.user_id = t.user_id AND l.session_id <> t.session_id AND l."timestamp" < t."timestamp"
),
sessions AS (
    SELECT session_id, step, count(DISTINCT other) AS n FROM earlier GROUP BY ALL
),
dealings AS (
    SELECT session_id, step, reference, count(*) AS n, max(seen) AS latest,
           count(*) FILTER (action_type = 'clickout item') AS clicks
    FROM earlier
    WHERE action_type IN ('clickout item', 'interaction item image', 'interaction item info',
                          'interaction item rating', 'interaction item deals', 'search for item')
    GROUP BY ALL
)
SELECT c.session_id, c.step, c.position, coalesce(s.n, 0) AS earlier_sessions,
       coalesce(d.n, 0) AS item_actions, coalesce(d.clicks, 0) AS item_clicks,
       c."timestamp" - d.latest AS seconds_since
FROM cands c
LEFT JOIN sessions s ON s.session_id = c.session_id AND s.step = c.step
LEFT JOIN dealings d ON d.session_id = c.session_id AND d.step = c.step AND d.reference = c.impression
