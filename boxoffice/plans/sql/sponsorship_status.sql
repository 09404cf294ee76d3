-- Every contract with sponsor, showing title and its status on the business day.
WITH c AS (SELECT DISTINCT * FROM sponsorship)
SELECT c.id_sponsor, p.sponsor_name, c.id_event, s.title AS event_title,
       c.contract_start_date, c.contract_end_date, c.contract_value, c.sponsor_level,
       CASE WHEN c.contract_end_date < DATE '2026-06-01' THEN 'Expired'
            WHEN c.contract_end_date = DATE '2026-06-01' THEN 'Expiring today'
            WHEN c.contract_start_date > DATE '2026-06-01' THEN 'Scheduled'
            ELSE 'Active' END AS current_status
FROM c JOIN sponsor p USING (id_sponsor) JOIN showing s USING (id_event)
