, raw AS (
    SELECT 'train_log' AS table_name, * FROM train_log
    UNION ALL SELECT 'test_log', * FROM test_log
),
rows AS (SELECT DISTINCT * FROM raw),
ordered AS (
    SELECT *, lag("timestamp") OVER w AS time_before, lag(step) OVER w AS step_before
    FROM rows WINDOW w AS (PARTITION BY table_name, session_id ORDER BY step)
),
found AS (
    SELECT table_name, 'repeated_row' AS check_name,
           count(*) - (SELECT count(*) FROM rows r WHERE r.table_name = raw.table_name) AS n
    FROM raw GROUP BY table_name
    UNION ALL SELECT table_name, 'time_goes_back', count(*) FROM ordered
    WHERE "timestamp" < time_before GROUP BY table_name
    UNION ALL SELECT table_name, 'step_gap', count(*) FROM ordered
    WHERE step <> 1 AND step_before IS DISTINCT FROM step - 1 GROUP BY table_name
    UNION ALL SELECT table_name, 'bad_slate', count(*) FROM rows
    WHERE action_type = 'clickout item'
      AND (impressions IS NULL OR prices IS NULL
           OR len(string_split(impressions, '|')) <> len(string_split(prices, '|'))
           OR NOT regexp_full_match(prices, '-?[0-9]+([|]-?[0-9]+)*'))
    GROUP BY table_name
    UNION ALL SELECT table_name, 'reference_not_in_slate', count(*) FROM rows
    WHERE action_type = 'clickout item' AND NOT list_contains(string_split(impressions, '|'), reference)
    GROUP BY table_name
    UNION ALL SELECT table_name, 'unknown_item', count(*) FROM rows
    WHERE reference NOT IN (SELECT CAST(item_id AS VARCHAR) FROM item_metadata WHERE item_id IS NOT NULL)
      AND action_type IN ('clickout item', 'interaction item image', 'interaction item info',
                          'interaction item rating', 'interaction item deals', 'search for item')
    GROUP BY table_name
    UNION ALL SELECT table_name, 'shared_session', count(*) FROM rows r
    WHERE session_id IN (SELECT session_id FROM train_log) AND session_id IN (SELECT session_id FROM test_log)
    GROUP BY table_name
    UNION ALL SELECT 'submission_template', 'no_target', count(*) FROM submission_template s
    WHERE NOT EXISTS (SELECT 1 FROM test_log t
                      WHERE t.action_type = 'clickout item' AND t.reference IS NULL AND t.user_id = s.user_id
                        AND t.session_id = s.session_id AND t.step = s.step)
),
checks AS (
    SELECT t AS table_name, c AS check_name
    FROM (SELECT unnest(['train_log', 'test_log']) AS t),
         (SELECT unnest(['repeated_row', 'time_goes_back', 'step_gap', 'bad_slate',
                         'reference_not_in_slate', 'unknown_item', 'shared_session']) AS c)
    UNION ALL SELECT 'submission_template', 'no_target'
)
SELECT c.table_name, c.check_name, CAST(coalesce(f.n, 0) AS BIGINT) AS violations
FROM checks c LEFT JOIN found f ON f.table_name = c.table_name AND f.check_name = c.check_name
