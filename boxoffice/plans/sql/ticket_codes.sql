-- Printed code of every distinct ticket.
WITH t AS (SELECT DISTINCT id_participant, id_event, registration_date FROM registration)
SELECT id_participant, id_event,
       hex(id_event) || '-' || hex(id_participant) || '-' || hex(epoch(registration_date)::BIGINT) AS ticket_code
FROM t
