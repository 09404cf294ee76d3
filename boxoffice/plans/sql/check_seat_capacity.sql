-- Single-seat requests finding their showing sold out, in request order.
WITH r AS (SELECT DISTINCT ON (request_id) request_id, id_event FROM ticket_requests
           WHERE kind IN ('new', 'existing')),
sold AS (SELECT id_event, count(*) AS n FROM (SELECT DISTINCT id_participant, id_event FROM registration) GROUP BY id_event),
k AS (SELECT request_id, id_event, row_number() OVER (PARTITION BY id_event ORDER BY request_id) AS rk FROM r)
SELECT k.request_id, k.id_event,
       CASE WHEN s.id_event IS NULL THEN 'UNKNOWN_EVENT'
            WHEN coalesce(sold.n, 0) + k.rk - 1 >= s.max_seats THEN 'SOLD_OUT' END AS reason
FROM k LEFT JOIN showing s USING (id_event) LEFT JOIN sold USING (id_event)
