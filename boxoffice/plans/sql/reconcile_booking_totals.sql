-- Bookings whose stored total differs from the sum of their tickets.
WITH t AS (SELECT DISTINCT id_participant, id_event, id_booking, purchase_price FROM registration),
bt AS (SELECT id_booking, sum(purchase_price) AS s FROM t GROUP BY id_booking)
SELECT b.id_booking, b.total_amount, coalesce(bt.s, 0)::DECIMAL(18,2) AS ticket_total,
       (b.total_amount - coalesce(bt.s, 0))::DECIMAL(18,2) AS difference
FROM booking b LEFT JOIN bt USING (id_booking)
WHERE b.total_amount <> coalesce(bt.s, 0)
