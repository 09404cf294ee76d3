-- Address-book matches of the people named by single registrations.
WITH r AS (SELECT DISTINCT ON (request_id) request_id, id_user, name, surname,
                  CASE WHEN regexp_full_match(birth_date, '\d{4}-\d{2}-\d{2}') THEN try_cast(birth_date AS DATE) END AS b
           FROM ticket_requests WHERE kind = 'new'),
m AS (SELECT r.request_id, count(p.id_participant) AS n, min(p.id_participant) AS first_id
      FROM r LEFT JOIN participant p
        ON p.id_user = r.id_user AND p.birth_date = r.b
       AND lower(strip_accents(translate(p.name, 'øØłŁ', 'oOlL'))) = lower(strip_accents(translate(r.name, 'øØłŁ', 'oOlL')))
       AND lower(strip_accents(translate(p.surname, 'øØłŁ', 'oOlL'))) = lower(strip_accents(translate(r.surname, 'øØłŁ', 'oOlL')))
      GROUP BY r.request_id)
SELECT request_id, n::BIGINT AS matches, CASE WHEN n = 1 THEN first_id END AS id_participant, n = 0 AS is_new
FROM m
