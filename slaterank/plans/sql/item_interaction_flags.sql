, f AS (
    SELECT session_id, reference,
        max(CAST(action_type = 'interaction item rating' AS INTEGER)) AS iired,
        max(CAST(action_type = 'interaction item info' AS INTEGER)) AS iifed,
        max(CAST(action_type = 'interaction item image' AS INTEGER)) AS iiied,
        max(CAST(action_type = 'interaction item deals' AS INTEGER)) AS iided,
        max(CAST(action_type = 'search for item' AS INTEGER)) AS sfied
    FROM marked WHERE reference IS NOT NULL GROUP BY session_id, reference
)
SELECT c.session_id, c.step, c.position,
    coalesce(f.iired, 0) AS iired, coalesce(f.iifed, 0) AS iifed, coalesce(f.iiied, 0) AS iiied,
    coalesce(f.iided, 0) AS iided, coalesce(f.sfied, 0) AS sfied
FROM cands c LEFT JOIN f ON f.session_id = c.session_id AND f.reference = c.impression
