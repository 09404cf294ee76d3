-- One new booking id per distinct ticket request above the stored maximum, in request order.
SELECT request_id, (SELECT coalesce(max(id_booking), 0) FROM booking) + row_number() OVER (ORDER BY request_id) AS new_id
FROM (SELECT DISTINCT request_id FROM ticket_requests)
