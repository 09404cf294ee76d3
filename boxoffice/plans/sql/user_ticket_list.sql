-- Tickets of every account's people with full name, newest showing first.
WITH t AS (SELECT DISTINCT id_participant, id_event FROM registration)
SELECT p.id_user, t.id_event, t.id_participant, s.title AS event_name, s.event_date,
       p.name || ' ' || p.surname AS participant
FROM t JOIN showing s USING (id_event) JOIN participant p USING (id_participant)
ORDER BY p.id_user, s.event_date DESC, t.id_event, t.id_participant
