-- Showings holding more distinct tickets than seats.
WITH t AS (SELECT DISTINCT id_participant, id_event FROM registration),
ts AS (SELECT id_event, count(*) AS n FROM t GROUP BY id_event)
SELECT s.id_event, s.max_seats, ts.n::BIGINT AS tickets_sold, (ts.n - s.max_seats)::BIGINT AS excess
FROM showing s JOIN ts USING (id_event) WHERE ts.n > s.max_seats
