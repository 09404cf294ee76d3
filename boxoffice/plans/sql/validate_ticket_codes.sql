-- Scans whose code, ignoring case, is the code of an issued ticket.
WITH t AS (SELECT DISTINCT * FROM registration),
u AS (SELECT s.title AS event_name, s.event_date, p.name, p.surname,
             hex(t.id_event) || '-' || hex(t.id_participant) || '-' || hex(epoch(t.registration_date)::BIGINT) AS ticket_code
      FROM t JOIN showing s USING (id_event) JOIN venue v ON v.id_location = s.id_location
      JOIN participant p ON p.id_participant = t.id_participant),
g AS (SELECT DISTINCT scan_id, code FROM gate_scans)
SELECT g.scan_id, 'VALID' AS status, u.event_name, u.event_date, u.name, u.surname, u.ticket_code
FROM g JOIN u ON upper(g.code) = u.ticket_code
