, si AS (
    SELECT session_id, reference,
        bool_or(action_type = 'interaction item image') AS img,
        bool_or(action_type IN ('interaction item image', 'interaction item info', 'interaction item rating',
                                'interaction item deals', 'search for item')) AS anyv,
        bool_or(action_type = 'clickout item') AS clk
    FROM hist WHERE reference IS NOT NULL
      AND action_type IN ('clickout item', 'interaction item image', 'interaction item info',
                          'interaction item rating', 'interaction item deals', 'search for item')
    GROUP BY session_id, reference
)
SELECT reference AS item,
    CASE WHEN count(*) FILTER (WHERE img OR clk) = 0 THEN NULL
         ELSE count(*) FILTER (WHERE img AND NOT clk) / count(*) FILTER (WHERE img OR clk) END AS dropout_rate,
    CASE WHEN count(*) FILTER (WHERE anyv OR clk) = 0 THEN NULL
         ELSE count(*) FILTER (WHERE anyv AND NOT clk) / count(*) FILTER (WHERE anyv OR clk) END AS all_dropout_rate
FROM si GROUP BY reference
