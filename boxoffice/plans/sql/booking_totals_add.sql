-- Booking totals plus the prices of tickets registered since 2026-04-01.
WITH t AS (SELECT DISTINCT id_participant, id_event, id_booking, purchase_price, registration_date FROM registration),
n AS (SELECT id_booking, sum(purchase_price) AS s FROM t
      WHERE registration_date >= TIMESTAMP '2026-04-01 00:00:00' GROUP BY id_booking)
SELECT b.id_booking, (b.total_amount + coalesce(n.s, 0))::DECIMAL(18,2) AS total_amount
FROM booking b LEFT JOIN n USING (id_booking)
