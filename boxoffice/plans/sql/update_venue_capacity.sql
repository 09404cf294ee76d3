-- Every venue's capacity halved, refused below a current or future showing's seats.
WITH big AS (SELECT id_location, max(max_seats) AS m FROM showing
             WHERE event_date >= DATE '2026-06-01' GROUP BY id_location),
d AS (SELECT v.id_location, v.capacity, v.capacity // 2 AS new_cap,
             CASE WHEN v.capacity // 2 < v.capacity AND big.m > v.capacity // 2 THEN 'CAPACITY_IN_USE' END AS reason
      FROM venue v LEFT JOIN big USING (id_location))
SELECT id_location, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN new_cap ELSE capacity END AS capacity
FROM d
