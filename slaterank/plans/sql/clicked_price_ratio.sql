, clicks AS (
    SELECT session_id,
        coalesce(TRY_CAST(string_split(prices, '|')[list_position(string_split(impressions, '|'), reference)] AS BIGINT), 0) AS pr
    FROM hist WHERE action_type = 'clickout item'
),
m AS (SELECT session_id, avg(pr) AS mean FROM clicks GROUP BY session_id)
SELECT c.session_id, c.step, c.position, coalesce(m.mean, -1.0) AS couted_price_mean,
    CASE WHEN coalesce(m.mean, -1.0) = 0 THEN NULL WHEN c.price / coalesce(m.mean, -1.0) < 0 THEN 0.0
        ELSE c.price / coalesce(m.mean, -1.0) END
        AS clickouted_price_diff
FROM cands c LEFT JOIN m USING (session_id)
