, clk AS (
    SELECT session_id, reference, min(step) AS first_step FROM hist
    WHERE action_type = 'clickout item' AND reference IS NOT NULL GROUP BY session_id, reference
),
edges AS (
    SELECT a.reference AS item, b.reference AS neighbour, count(*) AS n
    FROM clk a JOIN clk b ON a.session_id = b.session_id AND a.reference <> b.reference
    GROUP BY a.reference, b.reference
),
linked AS (
    SELECT c.session_id, c.step, c.position, e.n, k.first_step,
        row_number() OVER (PARTITION BY c.session_id, c.step, c.position ORDER BY k.first_step) AS rn
    FROM cands c JOIN clk k ON k.session_id = c.session_id
    JOIN edges e ON e.item = k.reference AND e.neighbour = c.impression
),
s AS (
    SELECT c.session_id, c.step, c.position, l.n AS sv2v_score
    FROM cands c LEFT JOIN linked l ON l.session_id = c.session_id AND l.step = c.step
        AND l.position = c.position AND l.rn = 1
),
z AS (
    SELECT *, avg(sv2v_score) OVER g AS sv2v_score_mean, stddev_samp(sv2v_score) OVER g AS sv2v_score_std
    FROM s WINDOW g AS (PARTITION BY session_id, step)
)
SELECT session_id, step, position, sv2v_score, sv2v_score_mean, sv2v_score_std,
    CASE WHEN sv2v_score IS NULL OR sv2v_score_std IS NULL OR sv2v_score_std = 0 THEN NULL
         ELSE sv2v_score - sv2v_score_mean / sv2v_score_std END AS sv2v_score_norm
FROM z
