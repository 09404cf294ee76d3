-- Share of seats sold per showing as text with one decimal.
WITH t AS (SELECT DISTINCT id_participant, id_event FROM registration),
ts AS (SELECT id_event, count(*) AS n FROM t GROUP BY id_event)
SELECT s.id_event, coalesce(ts.n, 0)::BIGINT AS tickets_sold,
       CASE WHEN s.max_seats = 0 THEN NULL ELSE
         ((2000 * coalesce(ts.n, 0) + s.max_seats) // (2 * s.max_seats) // 10)::VARCHAR || '.' ||
         ((2000 * coalesce(ts.n, 0) + s.max_seats) // (2 * s.max_seats) % 10)::VARCHAR || '%' END AS occupancy_rate
FROM showing s LEFT JOIN ts USING (id_event)
