-- Past and future showings of every account's people.
WITH t AS (SELECT DISTINCT id_participant, id_event FROM registration)
SELECT p.id_user, t.id_participant, p.name AS participant_name, p.surname AS participant_surname,
       t.id_event, s.title AS event_title, s.event_date, s.event_start_time
FROM t JOIN showing s USING (id_event) JOIN participant p USING (id_participant)
