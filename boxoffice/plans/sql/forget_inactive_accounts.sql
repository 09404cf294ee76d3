-- Accounts without activity since 2026-01-01, and how many of their people are deleted or anonymised.
WITH held AS (SELECT r.id_participant, max(r.registration_date) AS sold, max(s.event_date) AS shown
              FROM registration r LEFT JOIN showing s USING (id_event) GROUP BY r.id_participant),
people AS (SELECT p.id_user, count(*) FILTER (WHERE h.id_participant IS NULL) AS unused, count(h.id_participant) AS kept,
                  max(h.sold) AS sold, max(h.shown) AS shown
           FROM participant p LEFT JOIN held h USING (id_participant) GROUP BY p.id_user),
booked AS (SELECT id_user, max(booking_date) AS latest FROM booking GROUP BY id_user)
SELECT u.id_user,
       CASE WHEN b.id_user IS NULL AND coalesce(p.kept, 0) = 0 THEN 'ERASED' ELSE 'ANONYMISED' END AS action,
       coalesce(p.unused, 0)::BIGINT AS people_erased, coalesce(p.kept, 0)::BIGINT AS people_anonymised
FROM user_account u LEFT JOIN people p USING (id_user) LEFT JOIN booked b USING (id_user)
WHERE coalesce(u.registration_date < DATE '2026-01-01', true) AND coalesce(b.latest < DATE '2026-01-01', true)
  AND coalesce(p.sold < DATE '2026-01-01', true) AND coalesce(p.shown < DATE '2026-01-01', true)
