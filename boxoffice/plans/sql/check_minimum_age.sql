-- Requests for people younger on the business day than the showing's minimum age.
WITH r AS (SELECT DISTINCT ON (request_id) request_id, id_participant, id_event
           FROM ticket_requests WHERE kind = 'existing')
SELECT r.request_id,
       CASE WHEN (2026 - year(p.birth_date) - CASE WHEN 601 < month(p.birth_date) * 100 + day(p.birth_date) THEN 1 ELSE 0 END) < s.min_age
            THEN 'UNDER_AGE' END AS reason
FROM r LEFT JOIN participant p USING (id_participant) LEFT JOIN showing s ON s.id_event = r.id_event
