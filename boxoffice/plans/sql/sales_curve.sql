-- Tickets and revenue by showing and day of sale, with running totals.
WITH t AS (SELECT DISTINCT id_event, id_participant, registration_date::DATE AS sale_date, purchase_price FROM registration),
d AS (SELECT id_event, sale_date, count(*) AS tickets, sum(purchase_price) AS revenue FROM t GROUP BY ALL)
SELECT id_event, sale_date, datediff('day', sale_date, event_date) AS days_before, tickets, revenue::DECIMAL(18,2) AS revenue,
       sum(tickets) OVER w AS tickets_to_date, (sum(revenue) OVER w)::DECIMAL(18,2) AS revenue_to_date
FROM d JOIN showing USING (id_event)
WINDOW w AS (PARTITION BY id_event ORDER BY sale_date)
