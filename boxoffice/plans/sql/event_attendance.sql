-- Tickets sold against tickets scanned at least once, per showing.
WITH t AS (SELECT DISTINCT id_participant, id_event, registration_date FROM registration),
c AS (SELECT id_participant, id_event,
             hex(id_event) || '-' || hex(id_participant) || '-' || hex(epoch(registration_date)::BIGINT) AS code
      FROM t),
a AS (SELECT DISTINCT c.id_participant, c.id_event FROM c JOIN gate_scans g ON upper(g.code) = c.code),
sold AS (SELECT id_event, count(*) AS n FROM t GROUP BY id_event),
adm AS (SELECT id_event, count(*) AS n FROM a GROUP BY id_event)
SELECT s.id_event, coalesce(sold.n, 0)::BIGINT AS tickets_sold, coalesce(adm.n, 0)::BIGINT AS admitted,
       (coalesce(sold.n, 0) - coalesce(adm.n, 0))::BIGINT AS no_shows,
       CASE WHEN coalesce(sold.n, 0) > 0 THEN coalesce(adm.n, 0) / sold.n END::DOUBLE AS attendance_rate
FROM showing s LEFT JOIN sold USING (id_event) LEFT JOIN adm USING (id_event)
