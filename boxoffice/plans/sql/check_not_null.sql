-- Required columns holding NULL, one row per table, row and column.
SELECT DISTINCT * FROM (
SELECT 'venue' AS table_name, coalesce(CAST(id_location AS VARCHAR), '') AS row_key, 'NOT_NULL' AS rule, 'id_location' AS detail FROM venue WHERE id_location IS NULL
UNION ALL
SELECT 'venue' AS table_name, coalesce(CAST(id_location AS VARCHAR), '') AS row_key, 'NOT_NULL' AS rule, 'name' AS detail FROM venue WHERE name IS NULL
UNION ALL
SELECT 'venue' AS table_name, coalesce(CAST(id_location AS VARCHAR), '') AS row_key, 'NOT_NULL' AS rule, 'capacity' AS detail FROM venue WHERE capacity IS NULL
UNION ALL
SELECT 'venue' AS table_name, coalesce(CAST(id_location AS VARCHAR), '') AS row_key, 'NOT_NULL' AS rule, 'address' AS detail FROM venue WHERE address IS NULL
UNION ALL
SELECT 'venue' AS table_name, coalesce(CAST(id_location AS VARCHAR), '') AS row_key, 'NOT_NULL' AS rule, 'city' AS detail FROM venue WHERE city IS NULL
UNION ALL
SELECT 'sponsor' AS table_name, coalesce(CAST(id_sponsor AS VARCHAR), '') AS row_key, 'NOT_NULL' AS rule, 'id_sponsor' AS detail FROM sponsor WHERE id_sponsor IS NULL
UNION ALL
SELECT 'sponsor' AS table_name, coalesce(CAST(id_sponsor AS VARCHAR), '') AS row_key, 'NOT_NULL' AS rule, 'sponsor_name' AS detail FROM sponsor WHERE sponsor_name IS NULL
UNION ALL
SELECT 'sponsor' AS table_name, coalesce(CAST(id_sponsor AS VARCHAR), '') AS row_key, 'NOT_NULL' AS rule, 'contact' AS detail FROM sponsor WHERE contact IS NULL
UNION ALL
SELECT 'showing' AS table_name, coalesce(CAST(id_event AS VARCHAR), '') AS row_key, 'NOT_NULL' AS rule, 'id_event' AS detail FROM showing WHERE id_event IS NULL
UNION ALL
SELECT 'showing' AS table_name, coalesce(CAST(id_event AS VARCHAR), '') AS row_key, 'NOT_NULL' AS rule, 'title' AS detail FROM showing WHERE title IS NULL
UNION ALL
SELECT 'showing' AS table_name, coalesce(CAST(id_event AS VARCHAR), '') AS row_key, 'NOT_NULL' AS rule, 'event_date' AS detail FROM showing WHERE event_date IS NULL
UNION ALL
SELECT 'showing' AS table_name, coalesce(CAST(id_event AS VARCHAR), '') AS row_key, 'NOT_NULL' AS rule, 'event_start_time' AS detail FROM showing WHERE event_start_time IS NULL
UNION ALL
SELECT 'showing' AS table_name, coalesce(CAST(id_event AS VARCHAR), '') AS row_key, 'NOT_NULL' AS rule, 'event_end_time' AS detail FROM showing WHERE event_end_time IS NULL
UNION ALL
SELECT 'showing' AS table_name, coalesce(CAST(id_event AS VARCHAR), '') AS row_key, 'NOT_NULL' AS rule, 'description' AS detail FROM showing WHERE description IS NULL
UNION ALL
SELECT 'showing' AS table_name, coalesce(CAST(id_event AS VARCHAR), '') AS row_key, 'NOT_NULL' AS rule, 'max_seats' AS detail FROM showing WHERE max_seats IS NULL
UNION ALL
SELECT 'showing' AS table_name, coalesce(CAST(id_event AS VARCHAR), '') AS row_key, 'NOT_NULL' AS rule, 'ticket_price' AS detail FROM showing WHERE ticket_price IS NULL
UNION ALL
SELECT 'showing' AS table_name, coalesce(CAST(id_event AS VARCHAR), '') AS row_key, 'NOT_NULL' AS rule, 'min_age' AS detail FROM showing WHERE min_age IS NULL
UNION ALL
SELECT 'showing' AS table_name, coalesce(CAST(id_event AS VARCHAR), '') AS row_key, 'NOT_NULL' AS rule, 'id_location' AS detail FROM showing WHERE id_location IS NULL
UNION ALL
SELECT 'user_account' AS table_name, coalesce(CAST(id_user AS VARCHAR), '') AS row_key, 'NOT_NULL' AS rule, 'id_user' AS detail FROM user_account WHERE id_user IS NULL
UNION ALL
SELECT 'user_account' AS table_name, coalesce(CAST(id_user AS VARCHAR), '') AS row_key, 'NOT_NULL' AS rule, 'login_email' AS detail FROM user_account WHERE login_email IS NULL
UNION ALL
SELECT 'user_account' AS table_name, coalesce(CAST(id_user AS VARCHAR), '') AS row_key, 'NOT_NULL' AS rule, 'password_hash' AS detail FROM user_account WHERE password_hash IS NULL
UNION ALL
SELECT 'participant' AS table_name, coalesce(CAST(id_participant AS VARCHAR), '') AS row_key, 'NOT_NULL' AS rule, 'id_participant' AS detail FROM participant WHERE id_participant IS NULL
UNION ALL
SELECT 'participant' AS table_name, coalesce(CAST(id_participant AS VARCHAR), '') AS row_key, 'NOT_NULL' AS rule, 'name' AS detail FROM participant WHERE name IS NULL
UNION ALL
SELECT 'participant' AS table_name, coalesce(CAST(id_participant AS VARCHAR), '') AS row_key, 'NOT_NULL' AS rule, 'surname' AS detail FROM participant WHERE surname IS NULL
UNION ALL
SELECT 'participant' AS table_name, coalesce(CAST(id_participant AS VARCHAR), '') AS row_key, 'NOT_NULL' AS rule, 'birth_date' AS detail FROM participant WHERE birth_date IS NULL
UNION ALL
SELECT 'participant' AS table_name, coalesce(CAST(id_participant AS VARCHAR), '') AS row_key, 'NOT_NULL' AS rule, 'contact_email' AS detail FROM participant WHERE contact_email IS NULL
UNION ALL
SELECT 'participant' AS table_name, coalesce(CAST(id_participant AS VARCHAR), '') AS row_key, 'NOT_NULL' AS rule, 'id_user' AS detail FROM participant WHERE id_user IS NULL
UNION ALL
SELECT 'booking' AS table_name, coalesce(CAST(id_booking AS VARCHAR), '') AS row_key, 'NOT_NULL' AS rule, 'id_booking' AS detail FROM booking WHERE id_booking IS NULL
UNION ALL
SELECT 'booking' AS table_name, coalesce(CAST(id_booking AS VARCHAR), '') AS row_key, 'NOT_NULL' AS rule, 'total_amount' AS detail FROM booking WHERE total_amount IS NULL
UNION ALL
SELECT 'booking' AS table_name, coalesce(CAST(id_booking AS VARCHAR), '') AS row_key, 'NOT_NULL' AS rule, 'id_user' AS detail FROM booking WHERE id_user IS NULL
UNION ALL
SELECT 'registration' AS table_name, coalesce(CAST(id_participant AS VARCHAR), '') || '|' || coalesce(CAST(id_event AS VARCHAR), '') AS row_key, 'NOT_NULL' AS rule, 'id_participant' AS detail FROM registration WHERE id_participant IS NULL
UNION ALL
SELECT 'registration' AS table_name, coalesce(CAST(id_participant AS VARCHAR), '') || '|' || coalesce(CAST(id_event AS VARCHAR), '') AS row_key, 'NOT_NULL' AS rule, 'id_event' AS detail FROM registration WHERE id_event IS NULL
UNION ALL
SELECT 'registration' AS table_name, coalesce(CAST(id_participant AS VARCHAR), '') || '|' || coalesce(CAST(id_event AS VARCHAR), '') AS row_key, 'NOT_NULL' AS rule, 'id_booking' AS detail FROM registration WHERE id_booking IS NULL
UNION ALL
SELECT 'registration' AS table_name, coalesce(CAST(id_participant AS VARCHAR), '') || '|' || coalesce(CAST(id_event AS VARCHAR), '') AS row_key, 'NOT_NULL' AS rule, 'registration_date' AS detail FROM registration WHERE registration_date IS NULL
UNION ALL
SELECT 'registration' AS table_name, coalesce(CAST(id_participant AS VARCHAR), '') || '|' || coalesce(CAST(id_event AS VARCHAR), '') AS row_key, 'NOT_NULL' AS rule, 'purchase_price' AS detail FROM registration WHERE purchase_price IS NULL
UNION ALL
SELECT 'sponsorship' AS table_name, coalesce(CAST(id_sponsor AS VARCHAR), '') || '|' || coalesce(CAST(id_event AS VARCHAR), '') AS row_key, 'NOT_NULL' AS rule, 'id_sponsor' AS detail FROM sponsorship WHERE id_sponsor IS NULL
UNION ALL
SELECT 'sponsorship' AS table_name, coalesce(CAST(id_sponsor AS VARCHAR), '') || '|' || coalesce(CAST(id_event AS VARCHAR), '') AS row_key, 'NOT_NULL' AS rule, 'id_event' AS detail FROM sponsorship WHERE id_event IS NULL
UNION ALL
SELECT 'sponsorship' AS table_name, coalesce(CAST(id_sponsor AS VARCHAR), '') || '|' || coalesce(CAST(id_event AS VARCHAR), '') AS row_key, 'NOT_NULL' AS rule, 'contract_value' AS detail FROM sponsorship WHERE contract_value IS NULL
UNION ALL
SELECT 'sponsorship' AS table_name, coalesce(CAST(id_sponsor AS VARCHAR), '') || '|' || coalesce(CAST(id_event AS VARCHAR), '') AS row_key, 'NOT_NULL' AS rule, 'contract_start_date' AS detail FROM sponsorship WHERE contract_start_date IS NULL
UNION ALL
SELECT 'sponsorship' AS table_name, coalesce(CAST(id_sponsor AS VARCHAR), '') || '|' || coalesce(CAST(id_event AS VARCHAR), '') AS row_key, 'NOT_NULL' AS rule, 'contract_end_date' AS detail FROM sponsorship WHERE contract_end_date IS NULL
)
