-- Birth dates moved ten years later, refused when in the future or under age for a held ticket.
WITH strict AS (SELECT t.id_participant, max(s.min_age) AS m
                FROM (SELECT DISTINCT id_participant, id_event FROM registration) t
                JOIN showing s USING (id_event) GROUP BY t.id_participant),
n AS (SELECT p.id_participant, p.birth_date, (p.birth_date + INTERVAL 120 MONTH)::DATE AS nb, strict.m
      FROM participant p LEFT JOIN strict USING (id_participant)),
d AS (SELECT *, CASE WHEN nb > DATE '2026-06-01' THEN 'FUTURE_BIRTH_DATE'
                     WHEN m > (2026 - year(nb) - CASE WHEN 601 < month(nb) * 100 + day(nb) THEN 1 ELSE 0 END)
                     THEN 'AGE_CONFLICT' END AS reason FROM n)
SELECT id_participant, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN nb ELSE birth_date END AS birth_date
FROM d
