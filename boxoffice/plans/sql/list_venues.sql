-- Venue directory.
SELECT id_location, name, capacity, address, city FROM venue
