-- Showings with more seats than their venue holds.
SELECT s.id_event, CASE WHEN s.max_seats > v.capacity THEN 'EXCEEDS_VENUE' END AS reason
FROM showing s LEFT JOIN venue v USING (id_location)
