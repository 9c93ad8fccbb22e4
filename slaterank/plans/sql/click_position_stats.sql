, clicks AS (
    SELECT session_id,
        CASE WHEN coalesce(list_position(string_split(impressions, '|'), reference), 0) = 0 THEN 1
             ELSE list_position(string_split(impressions, '|'), reference) END AS p
    FROM hist WHERE action_type = 'clickout item'
),
s AS (SELECT session_id, min(p) AS mn, max(p) AS mx, avg(p) AS mean FROM clicks GROUP BY session_id)
SELECT c.session_id, c.step, c.position,
    coalesce(s.mn, 1) AS co_pos_min, coalesce(s.mx, 1) AS co_pos_max, coalesce(s.mean, 1.0) AS co_pos_mean,
    c.position + 1 - coalesce(s.mn, 1) AS co_pos_min_diff,
    c.position + 1 - coalesce(s.mean, 1.0) AS co_pos_mean_diff,
    coalesce(s.mx, 1) - (c.position + 1) AS clickouted_pos_max_diff
FROM cands c LEFT JOIN s USING (session_id)
