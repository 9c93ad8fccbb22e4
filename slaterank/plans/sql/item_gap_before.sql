, seq AS (
    SELECT *, "timestamp" - lag("timestamp") OVER (PARTITION BY session_id ORDER BY step) AS gap
    FROM marked
)
SELECT reference AS item,
    avg(gap) FILTER (WHERE gap > 0) AS ref_elapsed_mean,
    avg(gap) FILTER (WHERE gap > 0 AND action_type = 'clickout item') AS co_ref_elapsed_mean,
    avg(gap) FILTER (WHERE gap > 0 AND action_type = 'interaction item deals') AS iid_ref_elapsed_mean,
    avg(gap) FILTER (WHERE gap > 0 AND action_type = 'interaction item image') AS iii_ref_elapsed_mean,
    avg(gap) FILTER (WHERE gap > 0 AND action_type = 'interaction item info') AS iif_ref_elapsed_mean,
    avg(gap) FILTER (WHERE gap > 0 AND action_type = 'interaction item rating') AS iir_ref_elapsed_mean,
    avg(gap) FILTER (WHERE gap > 0 AND action_type = 'search for item') AS sfi_ref_elapsed_mean
FROM seq
WHERE is_y = 0 AND reference IS NOT NULL
  AND action_type IN ('clickout item', 'interaction item rating', 'interaction item info',
                      'interaction item image', 'interaction item deals', 'search for item')
GROUP BY reference
