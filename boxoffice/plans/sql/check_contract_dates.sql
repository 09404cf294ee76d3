-- Contracts ending before their showing's day.
WITH c AS (SELECT DISTINCT id_sponsor, id_event, contract_end_date FROM sponsorship)
SELECT c.id_sponsor, c.id_event,
       CASE WHEN c.contract_end_date < s.event_date THEN 'ENDS_BEFORE_EVENT' END AS reason
FROM c LEFT JOIN showing s USING (id_event)
