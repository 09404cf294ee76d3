-- Values outside their column's declared type.
SELECT DISTINCT * FROM (
SELECT 'venue' AS table_name, coalesce(CAST(id_location AS VARCHAR), '') AS row_key, 'DOMAIN' AS rule, 'id_location' AS detail FROM venue WHERE id_location < 0 OR id_location > 4294967295
UNION ALL
SELECT 'venue' AS table_name, coalesce(CAST(id_location AS VARCHAR), '') AS row_key, 'DOMAIN' AS rule, 'name' AS detail FROM venue WHERE length(name) > 100
UNION ALL
SELECT 'venue' AS table_name, coalesce(CAST(id_location AS VARCHAR), '') AS row_key, 'DOMAIN' AS rule, 'capacity' AS detail FROM venue WHERE capacity < 0 OR capacity > 4294967295
UNION ALL
SELECT 'venue' AS table_name, coalesce(CAST(id_location AS VARCHAR), '') AS row_key, 'DOMAIN' AS rule, 'address' AS detail FROM venue WHERE length(address) > 150
UNION ALL
SELECT 'venue' AS table_name, coalesce(CAST(id_location AS VARCHAR), '') AS row_key, 'DOMAIN' AS rule, 'city' AS detail FROM venue WHERE length(city) > 50
UNION ALL
SELECT 'sponsor' AS table_name, coalesce(CAST(id_sponsor AS VARCHAR), '') AS row_key, 'DOMAIN' AS rule, 'id_sponsor' AS detail FROM sponsor WHERE id_sponsor < 0 OR id_sponsor > 4294967295
UNION ALL
SELECT 'sponsor' AS table_name, coalesce(CAST(id_sponsor AS VARCHAR), '') AS row_key, 'DOMAIN' AS rule, 'sponsor_name' AS detail FROM sponsor WHERE length(sponsor_name) > 100
UNION ALL
SELECT 'sponsor' AS table_name, coalesce(CAST(id_sponsor AS VARCHAR), '') AS row_key, 'DOMAIN' AS rule, 'contact' AS detail FROM sponsor WHERE length(contact) > 100
UNION ALL
SELECT 'showing' AS table_name, coalesce(CAST(id_event AS VARCHAR), '') AS row_key, 'DOMAIN' AS rule, 'id_event' AS detail FROM showing WHERE id_event < 0 OR id_event > 4294967295
UNION ALL
SELECT 'showing' AS table_name, coalesce(CAST(id_event AS VARCHAR), '') AS row_key, 'DOMAIN' AS rule, 'title' AS detail FROM showing WHERE length(title) > 150
UNION ALL
SELECT 'showing' AS table_name, coalesce(CAST(id_event AS VARCHAR), '') AS row_key, 'DOMAIN' AS rule, 'event_start_time' AS detail FROM showing WHERE NOT regexp_full_match(event_start_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
UNION ALL
SELECT 'showing' AS table_name, coalesce(CAST(id_event AS VARCHAR), '') AS row_key, 'DOMAIN' AS rule, 'event_end_time' AS detail FROM showing WHERE NOT regexp_full_match(event_end_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
UNION ALL
SELECT 'showing' AS table_name, coalesce(CAST(id_event AS VARCHAR), '') AS row_key, 'DOMAIN' AS rule, 'max_seats' AS detail FROM showing WHERE max_seats < 0 OR max_seats > 4294967295
UNION ALL
SELECT 'showing' AS table_name, coalesce(CAST(id_event AS VARCHAR), '') AS row_key, 'DOMAIN' AS rule, 'ticket_price' AS detail FROM showing WHERE abs(ticket_price) >= 100000000
UNION ALL
SELECT 'showing' AS table_name, coalesce(CAST(id_event AS VARCHAR), '') AS row_key, 'DOMAIN' AS rule, 'min_age' AS detail FROM showing WHERE min_age < 0 OR min_age > 4294967295
UNION ALL
SELECT 'showing' AS table_name, coalesce(CAST(id_event AS VARCHAR), '') AS row_key, 'DOMAIN' AS rule, 'id_location' AS detail FROM showing WHERE id_location < 0 OR id_location > 4294967295
UNION ALL
SELECT 'user_account' AS table_name, coalesce(CAST(id_user AS VARCHAR), '') AS row_key, 'DOMAIN' AS rule, 'id_user' AS detail FROM user_account WHERE id_user < 0 OR id_user > 4294967295
UNION ALL
SELECT 'user_account' AS table_name, coalesce(CAST(id_user AS VARCHAR), '') AS row_key, 'DOMAIN' AS rule, 'login_email' AS detail FROM user_account WHERE length(login_email) > 100
UNION ALL
SELECT 'user_account' AS table_name, coalesce(CAST(id_user AS VARCHAR), '') AS row_key, 'DOMAIN' AS rule, 'password_hash' AS detail FROM user_account WHERE length(password_hash) > 255
UNION ALL
SELECT 'participant' AS table_name, coalesce(CAST(id_participant AS VARCHAR), '') AS row_key, 'DOMAIN' AS rule, 'id_participant' AS detail FROM participant WHERE id_participant < 0 OR id_participant > 4294967295
UNION ALL
SELECT 'participant' AS table_name, coalesce(CAST(id_participant AS VARCHAR), '') AS row_key, 'DOMAIN' AS rule, 'name' AS detail FROM participant WHERE length(name) > 50
UNION ALL
SELECT 'participant' AS table_name, coalesce(CAST(id_participant AS VARCHAR), '') AS row_key, 'DOMAIN' AS rule, 'surname' AS detail FROM participant WHERE length(surname) > 50
UNION ALL
SELECT 'participant' AS table_name, coalesce(CAST(id_participant AS VARCHAR), '') AS row_key, 'DOMAIN' AS rule, 'contact_email' AS detail FROM participant WHERE length(contact_email) > 100
UNION ALL
SELECT 'participant' AS table_name, coalesce(CAST(id_participant AS VARCHAR), '') AS row_key, 'DOMAIN' AS rule, 'id_user' AS detail FROM participant WHERE id_user < 0 OR id_user > 4294967295
UNION ALL
SELECT 'booking' AS table_name, coalesce(CAST(id_booking AS VARCHAR), '') AS row_key, 'DOMAIN' AS rule, 'id_booking' AS detail FROM booking WHERE id_booking < 0 OR id_booking > 4294967295
UNION ALL
SELECT 'booking' AS table_name, coalesce(CAST(id_booking AS VARCHAR), '') AS row_key, 'DOMAIN' AS rule, 'total_amount' AS detail FROM booking WHERE abs(total_amount) >= 100000000
UNION ALL
SELECT 'booking' AS table_name, coalesce(CAST(id_booking AS VARCHAR), '') AS row_key, 'DOMAIN' AS rule, 'id_user' AS detail FROM booking WHERE id_user < 0 OR id_user > 4294967295
UNION ALL
SELECT 'registration' AS table_name, coalesce(CAST(id_participant AS VARCHAR), '') || '|' || coalesce(CAST(id_event AS VARCHAR), '') AS row_key, 'DOMAIN' AS rule, 'id_participant' AS detail FROM registration WHERE id_participant < 0 OR id_participant > 4294967295
UNION ALL
SELECT 'registration' AS table_name, coalesce(CAST(id_participant AS VARCHAR), '') || '|' || coalesce(CAST(id_event AS VARCHAR), '') AS row_key, 'DOMAIN' AS rule, 'id_event' AS detail FROM registration WHERE id_event < 0 OR id_event > 4294967295
UNION ALL
SELECT 'registration' AS table_name, coalesce(CAST(id_participant AS VARCHAR), '') || '|' || coalesce(CAST(id_event AS VARCHAR), '') AS row_key, 'DOMAIN' AS rule, 'id_booking' AS detail FROM registration WHERE id_booking < 0 OR id_booking > 4294967295
UNION ALL
SELECT 'registration' AS table_name, coalesce(CAST(id_participant AS VARCHAR), '') || '|' || coalesce(CAST(id_event AS VARCHAR), '') AS row_key, 'DOMAIN' AS rule, 'purchase_price' AS detail FROM registration WHERE abs(purchase_price) >= 100000000
UNION ALL
SELECT 'sponsorship' AS table_name, coalesce(CAST(id_sponsor AS VARCHAR), '') || '|' || coalesce(CAST(id_event AS VARCHAR), '') AS row_key, 'DOMAIN' AS rule, 'id_sponsor' AS detail FROM sponsorship WHERE id_sponsor < 0 OR id_sponsor > 4294967295
UNION ALL
SELECT 'sponsorship' AS table_name, coalesce(CAST(id_sponsor AS VARCHAR), '') || '|' || coalesce(CAST(id_event AS VARCHAR), '') AS row_key, 'DOMAIN' AS rule, 'id_event' AS detail FROM sponsorship WHERE id_event < 0 OR id_event > 4294967295
UNION ALL
SELECT 'sponsorship' AS table_name, coalesce(CAST(id_sponsor AS VARCHAR), '') || '|' || coalesce(CAST(id_event AS VARCHAR), '') AS row_key, 'DOMAIN' AS rule, 'contract_value' AS detail FROM sponsorship WHERE abs(contract_value) >= 100000000
UNION ALL
SELECT 'sponsorship' AS table_name, coalesce(CAST(id_sponsor AS VARCHAR), '') || '|' || coalesce(CAST(id_event AS VARCHAR), '') AS row_key, 'DOMAIN' AS rule, 'sponsor_level' AS detail FROM sponsorship WHERE length(sponsor_level) > 50
)
