-- Every showing moved to the venue with the next higher id (the first after the last), refused when it outgrows it.
WITH m AS (SELECT s.id_event, s.max_seats, s.id_location,
                  coalesce((SELECT min(v.id_location) FROM venue v WHERE v.id_location > s.id_location),
                           (SELECT min(v.id_location) FROM venue v)) AS new_id
           FROM showing s),
d AS (SELECT m.*, CASE WHEN m.max_seats > v.capacity THEN 'EXCEEDS_VENUE' END AS reason
      FROM m LEFT JOIN venue v ON v.id_location = m.new_id)
SELECT id_event, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN new_id ELSE id_location END AS id_location
FROM d
