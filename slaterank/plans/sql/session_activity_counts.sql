, len AS (SELECT session_id, count(*) AS it_count FROM log GROUP BY session_id),
items AS (
    SELECT session_id,
        count(DISTINCT reference) / count(*) AS uniqueref_ratio,
        count(*) FILTER (WHERE action_type = 'interaction item rating') AS iir_cnt,
        count(*) FILTER (WHERE action_type = 'interaction item info') AS iif_cnt,
        count(*) FILTER (WHERE action_type = 'interaction item image') AS iii_cnt,
        count(*) FILTER (WHERE action_type = 'interaction item deals') AS iid_cnt,
        count(*) FILTER (WHERE action_type = 'search for item') AS sfi_cnt,
        count(*) FILTER (WHERE action_type = 'clickout item') AS co_cnt
    FROM hist
    WHERE action_type IN ('clickout item', 'interaction item rating', 'interaction item info',
                          'interaction item image', 'interaction item deals', 'search for item')
    GROUP BY session_id
)
SELECT t.session_id, t.step, n.it_count, CAST(n.it_count = 1 AS INTEGER) AS is_zeroit,
       i.uniqueref_ratio,
       coalesce(i.iir_cnt, 0) AS iir_cnt, coalesce(i.iif_cnt, 0) AS iif_cnt,
       coalesce(i.iii_cnt, 0) AS iii_cnt, coalesce(i.iid_cnt, 0) AS iid_cnt,
       coalesce(i.sfi_cnt, 0) AS sfi_cnt, coalesce(i.co_cnt, 0) AS co_cnt
FROM targets t JOIN len n USING (session_id) LEFT JOIN items i USING (session_id)
