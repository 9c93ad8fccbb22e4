, acts AS (
    SELECT reference,
        count(*) FILTER (WHERE action_type = 'clickout item') / count(*) AS co_at_rate,
        count(*) FILTER (WHERE action_type = 'interaction item deals') / count(*) AS iid_at_rate,
        count(*) FILTER (WHERE action_type = 'interaction item image') / count(*) AS iii_at_rate,
        count(*) FILTER (WHERE action_type = 'interaction item info') / count(*) AS iif_at_rate,
        count(*) FILTER (WHERE action_type = 'interaction item rating') / count(*) AS iir_at_rate,
        count(*) FILTER (WHERE action_type = 'search for item') / count(*) AS sfi_at_rate
    FROM hist WHERE reference IS NOT NULL
      AND action_type IN ('clickout item', 'interaction item rating', 'interaction item info',
                          'interaction item image', 'interaction item deals', 'search for item')
    GROUP BY reference
),
c AS (
    SELECT c.session_id, c.step, c.position,
        coalesce(a.co_at_rate, 0.0) AS co_at_rate, coalesce(a.iid_at_rate, 0.0) AS iid_at_rate,
        coalesce(a.iii_at_rate, 0.0) AS iii_at_rate, coalesce(a.iif_at_rate, 0.0) AS iif_at_rate,
        coalesce(a.iir_at_rate, 0.0) AS iir_at_rate, coalesce(a.sfi_at_rate, 0.0) AS sfi_at_rate
    FROM cands c LEFT JOIN acts a ON a.reference = c.impression
)
SELECT *,
    rank() OVER (PARTITION BY session_id, step ORDER BY co_at_rate DESC) + (count(*) OVER (PARTITION BY session_id, step, co_at_rate) - 1) / 2.0 AS co_at_rate_rank,
    rank() OVER (PARTITION BY session_id, step ORDER BY iid_at_rate DESC) + (count(*) OVER (PARTITION BY session_id, step, iid_at_rate) - 1) / 2.0 AS iid_at_rate_rank,
    rank() OVER (PARTITION BY session_id, step ORDER BY iii_at_rate DESC) + (count(*) OVER (PARTITION BY session_id, step, iii_at_rate) - 1) / 2.0 AS iii_at_rate_rank,
    rank() OVER (PARTITION BY session_id, step ORDER BY iif_at_rate DESC) + (count(*) OVER (PARTITION BY session_id, step, iif_at_rate) - 1) / 2.0 AS iif_at_rate_rank,
    rank() OVER (PARTITION BY session_id, step ORDER BY iir_at_rate DESC) + (count(*) OVER (PARTITION BY session_id, step, iir_at_rate) - 1) / 2.0 AS iir_at_rate_rank,
    rank() OVER (PARTITION BY session_id, step ORDER BY sfi_at_rate DESC) + (count(*) OVER (PARTITION BY session_id, step, sfi_at_rate) - 1) / 2.0 AS sfi_at_rate_rank
FROM c
