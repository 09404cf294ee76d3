-- Showings arriving without price and minimum age, given 0.00 and 0.
SELECT id_event, title, event_date, event_start_time, event_end_time, description, max_seats,
       0::DECIMAL(10,2) AS ticket_price, 0::BIGINT AS min_age, id_location
FROM showing
