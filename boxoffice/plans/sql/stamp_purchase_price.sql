-- Every distinct ticket priced at its showing's current list price.
WITH t AS (SELECT DISTINCT id_participant, id_event FROM registration)
SELECT t.id_participant, t.id_event, s.ticket_price AS purchase_price
FROM t LEFT JOIN showing s USING (id_event)
