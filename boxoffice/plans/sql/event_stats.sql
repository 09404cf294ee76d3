-- Tickets sold, seats left, ticket revenue and occupancy per showing.
WITH t AS (SELECT DISTINCT id_participant, id_event, purchase_price FROM registration),
ts AS (SELECT id_event, count(*) AS n, sum(purchase_price) AS rev FROM t GROUP BY id_event)
SELECT s.id_event, s.title, s.event_date, s.max_seats,
       coalesce(ts.n, 0)::BIGINT AS tickets_sold,
       (s.max_seats - coalesce(ts.n, 0))::BIGINT AS seats_remaining,
       coalesce(ts.rev, 0)::DECIMAL(18,2) AS total_revenue,
       CASE WHEN s.max_seats = 0 THEN NULL ELSE
         ((2000 * coalesce(ts.n, 0) + s.max_seats) // (2 * s.max_seats) // 10)::VARCHAR || '.' ||
         ((2000 * coalesce(ts.n, 0) + s.max_seats) // (2 * s.max_seats) % 10)::VARCHAR || '%' END AS occupancy_rate
FROM showing s LEFT JOIN ts USING (id_event)
