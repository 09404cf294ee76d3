-- Showings after every odd venue id moves up by one billion.
SELECT s.id_event,
       CASE WHEN v.id_location IS NOT NULL AND v.id_location % 2 = 1 THEN s.id_location + 1000000000
            ELSE s.id_location END AS id_location
FROM showing s LEFT JOIN (SELECT DISTINCT id_location FROM venue) v USING (id_location)
