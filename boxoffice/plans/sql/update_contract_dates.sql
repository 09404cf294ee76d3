-- The last amendment per stored contract applied to its dates unless it ends before the showing.
WITH c AS (SELECT DISTINCT id_sponsor, id_event, contract_start_date, contract_end_date FROM sponsorship),
u AS (SELECT DISTINCT ON (id_sponsor, id_event) id_sponsor, id_event,
             contract_start_date AS ns, contract_end_date AS ne
      FROM (SELECT DISTINCT * FROM contract_requests WHERE kind = 'update')
      ORDER BY id_sponsor, id_event, request_id DESC),
d AS (SELECT c.*, u.ns, u.ne,
             CASE WHEN u.ns IS NULL OR u.ne IS NULL THEN 'INVALID_VALUE'
                  WHEN u.ne < s.event_date THEN 'ENDS_BEFORE_EVENT' END AS reason
      FROM c JOIN u USING (id_sponsor, id_event) LEFT JOIN showing s USING (id_event))
SELECT id_sponsor, id_event, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN ns ELSE contract_start_date END AS contract_start_date,
       CASE WHEN reason IS NULL THEN ne ELSE contract_end_date END AS contract_end_date
FROM d
