-- Every ticket with showing, venue, holder and printed code.
WITH t AS (SELECT DISTINCT * FROM registration)
SELECT p.id_user, t.id_event, t.id_participant, t.id_booking, s.title AS event_name,
       v.name AS location_name, v.address, v.city, s.event_date, s.event_start_time,
       p.name, p.surname,
       hex(t.id_event) || '-' || hex(t.id_participant) || '-' || hex(epoch(t.registration_date)::BIGINT) AS ticket_code,
       t.purchase_price, t.registration_date
FROM t JOIN showing s USING (id_event) JOIN venue v ON v.id_location = s.id_location
JOIN participant p ON p.id_participant = t.id_participant
