-- Occupancy, ticket and sponsorship revenue per showing, each fact counted once.
WITH t AS (SELECT DISTINCT id_participant, id_event, purchase_price FROM registration),
ts AS (SELECT id_event, count(*) AS n, sum(purchase_price) AS rev FROM t GROUP BY id_event),
c AS (SELECT DISTINCT id_sponsor, id_event, contract_value FROM sponsorship),
cs AS (SELECT id_event, sum(contract_value) AS rev FROM c GROUP BY id_event)
SELECT s.id_event, s.title AS event_title, s.event_date,
       coalesce(ts.n, 0)::BIGINT AS tickets_sold, s.max_seats AS total_capacity,
       CASE WHEN s.max_seats = 0 THEN NULL ELSE
         ((2000 * coalesce(ts.n, 0) + s.max_seats) // (2 * s.max_seats) // 10)::VARCHAR || '.' ||
         ((2000 * coalesce(ts.n, 0) + s.max_seats) // (2 * s.max_seats) % 10)::VARCHAR || '%' END AS occupancy_rate,
       coalesce(ts.rev, 0)::DECIMAL(18,2) AS revenue_tickets,
       coalesce(cs.rev, 0)::DECIMAL(18,2) AS revenue_sponsorship,
       (coalesce(ts.rev, 0) + coalesce(cs.rev, 0))::DECIMAL(18,2) AS total_revenue
FROM showing s LEFT JOIN ts USING (id_event) LEFT JOIN cs USING (id_event)
ORDER BY total_revenue DESC, id_event
