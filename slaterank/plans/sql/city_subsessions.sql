SELECT session_id, step, city,
       CAST(row_number() OVER (PARTITION BY session_id, city ORDER BY step) AS INTEGER) AS sub_step
FROM log
