-- All orders with their stored totals.
SELECT id_booking, booking_date, total_amount, id_user FROM booking
