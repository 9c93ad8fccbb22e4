-- Shared definitions: the deduplicated log of both splits, the targets, the
-- non-target history and the candidates (one row per target and position).
WITH log AS (
    SELECT DISTINCT 1 AS is_train, 't' || session_id AS session_id, user_id, "timestamp", step,
           action_type, reference, platform, city, device, current_filters, impressions, prices
    FROM train_log
    UNION ALL
    SELECT DISTINCT 0 AS is_train, session_id, user_id, "timestamp", step,
           action_type, reference, platform, city, device, current_filters, impressions, prices
    FROM test_log
),
last_click AS (
    SELECT session_id, max(step) AS step
    FROM log WHERE is_train = 1 AND action_type = 'clickout item'
    GROUP BY session_id
),
marked AS (
    SELECT l.*,
           CASE WHEN l.is_train = 1 AND lc.step IS NOT NULL THEN 1
                WHEN l.is_train = 0 AND l.action_type = 'clickout item' AND l.reference IS NULL THEN 1
                ELSE 0 END AS is_y
    FROM log l LEFT JOIN last_click lc
      ON l.session_id = lc.session_id AND l.step = lc.step AND l.action_type = 'clickout item'
),
targets AS (SELECT * FROM marked WHERE is_y = 1),
hist AS (SELECT * FROM marked WHERE is_y = 0),
cands AS (
    SELECT t.session_id, t.step, CAST(u.ord - 1 AS INTEGER) AS position, u.item AS impression,
           TRY_CAST(string_split(t.prices, '|')[u.ord] AS BIGINT) AS price,
           CAST(len(string_split(t.impressions, '|')) AS INTEGER) AS n_imps,
           t.is_train, t."timestamp", t.reference, t.city, t.platform, t.user_id
    FROM targets t, unnest(string_split(t.impressions, '|')) WITH ORDINALITY AS u(item, ord)
)
