-- Contracts per showing with status, largest value first.
WITH c AS (SELECT DISTINCT * FROM sponsorship)
SELECT c.id_event, c.id_sponsor, p.sponsor_name, c.contract_value,
       c.contract_start_date, c.contract_end_date,
       CASE WHEN c.contract_end_date < DATE '2026-06-01' THEN 'Expired'
            WHEN c.contract_end_date = DATE '2026-06-01' THEN 'Expiring today'
            WHEN c.contract_start_date > DATE '2026-06-01' THEN 'Scheduled'
            ELSE 'Active' END AS current_status,
       c.sponsor_level
FROM c JOIN sponsor p USING (id_sponsor) JOIN showing s USING (id_event)
ORDER BY c.id_event, c.contract_value DESC, c.id_sponsor
