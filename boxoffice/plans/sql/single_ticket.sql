-- Ticket details for the (showing, participant) pairs named by cancellation requests.
WITH t AS (SELECT DISTINCT * FROM registration),
q AS (SELECT DISTINCT id_event, id_participant FROM ticket_requests
      WHERE kind = 'unregister' AND id_event IS NOT NULL AND id_participant IS NOT NULL)
SELECT t.id_event, t.id_participant, s.title AS event_name,
       v.name AS location_name, v.address, v.city, s.event_date, s.event_start_time,
       p.name, p.surname,
       hex(t.id_event) || '-' || hex(t.id_participant) || '-' || hex(epoch(t.registration_date)::BIGINT) AS ticket_code,
       t.purchase_price, t.registration_date
FROM t JOIN q USING (id_event, id_participant) JOIN showing s USING (id_event)
JOIN venue v ON v.id_location = s.id_location
JOIN participant p ON p.id_participant = t.id_participant
