, acts AS (
    SELECT session_id, reference, action_type FROM hist
    WHERE action_type IN ('clickout item', 'interaction item rating', 'interaction item info',
                          'interaction item image', 'interaction item deals', 'search for item')
),
tot AS (SELECT session_id, count(*) AS cnt FROM acts GROUP BY session_id),
per AS (
    SELECT session_id, reference,
        count(*) FILTER (WHERE action_type = 'clickout item') AS co,
        count(*) FILTER (WHERE action_type = 'interaction item deals') AS iid,
        count(*) FILTER (WHERE action_type = 'interaction item image') AS iii,
        count(*) FILTER (WHERE action_type = 'interaction item info') AS iif,
        count(*) FILTER (WHERE action_type = 'interaction item rating') AS iir,
        count(*) FILTER (WHERE action_type = 'search for item') AS sfi
    FROM acts WHERE reference IS NOT NULL GROUP BY session_id, reference
)
SELECT c.session_id, c.step, c.position,
    CASE WHEN p.reference IS NULL THEN NULL ELSE t.cnt END AS cnt,
    p.co / t.cnt AS co_ratio, p.iid / t.cnt AS iid_ratio, p.iii / t.cnt AS iii_ratio,
    p.iif / t.cnt AS iif_ratio, p.iir / t.cnt AS iir_ratio, p.sfi / t.cnt AS sfi_ratio
FROM cands c LEFT JOIN tot t USING (session_id)
LEFT JOIN per p ON p.session_id = c.session_id AND p.reference = c.impression
