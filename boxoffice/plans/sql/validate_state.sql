-- Every key, NULL, domain, check, reference and business rule violation of the state.
SELECT DISTINCT * FROM (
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
UNION ALL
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
UNION ALL
SELECT DISTINCT * FROM (
SELECT 'venue' AS table_name, coalesce(CAST(id_location AS VARCHAR), '') AS row_key, 'UNIQUE' AS rule, 'primary' AS detail FROM (SELECT *, count(*) OVER (PARTITION BY id_location) AS n FROM venue WHERE id_location IS NOT NULL) WHERE n >= 2
UNION ALL
SELECT 'venue' AS table_name, coalesce(CAST(id_location AS VARCHAR), '') AS row_key, 'UNIQUE' AS rule, 'name' AS detail FROM (SELECT *, count(*) OVER (PARTITION BY lower(strip_accents(translate(name, 'øØłŁ', 'oOlL')))) AS n FROM venue WHERE name IS NOT NULL) WHERE n >= 2
UNION ALL
SELECT 'sponsor' AS table_name, coalesce(CAST(id_sponsor AS VARCHAR), '') AS row_key, 'UNIQUE' AS rule, 'primary' AS detail FROM (SELECT *, count(*) OVER (PARTITION BY id_sponsor) AS n FROM sponsor WHERE id_sponsor IS NOT NULL) WHERE n >= 2
UNION ALL
SELECT 'sponsor' AS table_name, coalesce(CAST(id_sponsor AS VARCHAR), '') AS row_key, 'UNIQUE' AS rule, 'sponsor_name' AS detail FROM (SELECT *, count(*) OVER (PARTITION BY lower(strip_accents(translate(sponsor_name, 'øØłŁ', 'oOlL')))) AS n FROM sponsor WHERE sponsor_name IS NOT NULL) WHERE n >= 2
UNION ALL
SELECT 'showing' AS table_name, coalesce(CAST(id_event AS VARCHAR), '') AS row_key, 'UNIQUE' AS rule, 'primary' AS detail FROM (SELECT *, count(*) OVER (PARTITION BY id_event) AS n FROM showing WHERE id_event IS NOT NULL) WHERE n >= 2
UNION ALL
SELECT 'showing' AS table_name, coalesce(CAST(id_event AS VARCHAR), '') AS row_key, 'UNIQUE' AS rule, 'location_date_start' AS detail FROM (SELECT *, count(*) OVER (PARTITION BY id_location, event_date, event_start_time) AS n FROM showing WHERE id_location IS NOT NULL AND event_date IS NOT NULL AND event_start_time IS NOT NULL) WHERE n >= 2
UNION ALL
SELECT 'showing' AS table_name, coalesce(CAST(id_event AS VARCHAR), '') AS row_key, 'UNIQUE' AS rule, 'title_date_start_location' AS detail FROM (SELECT *, count(*) OVER (PARTITION BY lower(strip_accents(translate(title, 'øØłŁ', 'oOlL'))), event_date, event_start_time, id_location) AS n FROM showing WHERE title IS NOT NULL AND event_date IS NOT NULL AND event_start_time IS NOT NULL AND id_location IS NOT NULL) WHERE n >= 2
UNION ALL
SELECT 'user_account' AS table_name, coalesce(CAST(id_user AS VARCHAR), '') AS row_key, 'UNIQUE' AS rule, 'primary' AS detail FROM (SELECT *, count(*) OVER (PARTITION BY id_user) AS n FROM user_account WHERE id_user IS NOT NULL) WHERE n >= 2
UNION ALL
SELECT 'user_account' AS table_name, coalesce(CAST(id_user AS VARCHAR), '') AS row_key, 'UNIQUE' AS rule, 'login_email' AS detail FROM (SELECT *, count(*) OVER (PARTITION BY lower(strip_accents(translate(login_email, 'øØłŁ', 'oOlL')))) AS n FROM user_account WHERE login_email IS NOT NULL) WHERE n >= 2
UNION ALL
SELECT 'participant' AS table_name, coalesce(CAST(id_participant AS VARCHAR), '') AS row_key, 'UNIQUE' AS rule, 'primary' AS detail FROM (SELECT *, count(*) OVER (PARTITION BY id_participant) AS n FROM participant WHERE id_participant IS NOT NULL) WHERE n >= 2
UNION ALL
SELECT 'booking' AS table_name, coalesce(CAST(id_booking AS VARCHAR), '') AS row_key, 'UNIQUE' AS rule, 'primary' AS detail FROM (SELECT *, count(*) OVER (PARTITION BY id_booking) AS n FROM booking WHERE id_booking IS NOT NULL) WHERE n >= 2
UNION ALL
SELECT 'registration' AS table_name, coalesce(CAST(id_participant AS VARCHAR), '') || '|' || coalesce(CAST(id_event AS VARCHAR), '') AS row_key, 'UNIQUE' AS rule, 'primary' AS detail FROM (SELECT *, count(*) OVER (PARTITION BY id_participant, id_event) AS n FROM registration WHERE id_participant IS NOT NULL AND id_event IS NOT NULL) WHERE n >= 2
UNION ALL
SELECT 'sponsorship' AS table_name, coalesce(CAST(id_sponsor AS VARCHAR), '') || '|' || coalesce(CAST(id_event AS VARCHAR), '') AS row_key, 'UNIQUE' AS rule, 'primary' AS detail FROM (SELECT *, count(*) OVER (PARTITION BY id_sponsor, id_event) AS n FROM sponsorship WHERE id_sponsor IS NOT NULL AND id_event IS NOT NULL) WHERE n >= 2
)
UNION ALL
SELECT DISTINCT * FROM (
SELECT 'showing' AS table_name, coalesce(CAST(id_event AS VARCHAR), '') AS row_key, 'CHECK' AS rule, 'ticket_price' AS detail FROM showing WHERE ticket_price < 0
UNION ALL
SELECT 'user_account' AS table_name, coalesce(CAST(id_user AS VARCHAR), '') AS row_key, 'CHECK' AS rule, 'login_email' AS detail FROM user_account WHERE NOT contains(login_email, '@')
UNION ALL
SELECT 'participant' AS table_name, coalesce(CAST(id_participant AS VARCHAR), '') AS row_key, 'CHECK' AS rule, 'contact_email' AS detail FROM participant WHERE NOT contains(contact_email, '@')
UNION ALL
SELECT 'sponsorship' AS table_name, coalesce(CAST(id_sponsor AS VARCHAR), '') || '|' || coalesce(CAST(id_event AS VARCHAR), '') AS row_key, 'CHECK' AS rule, 'contract_dates' AS detail FROM sponsorship WHERE contract_end_date < contract_start_date
)
UNION ALL
SELECT DISTINCT * FROM (
SELECT 'showing' AS table_name, coalesce(CAST(c.id_event AS VARCHAR), '') AS row_key, 'FOREIGN_KEY' AS rule, 'id_location' AS detail FROM showing c WHERE c.id_location IS NOT NULL AND NOT EXISTS (SELECT 1 FROM venue p WHERE p.id_location = c.id_location)
UNION ALL
SELECT 'participant' AS table_name, coalesce(CAST(c.id_participant AS VARCHAR), '') AS row_key, 'FOREIGN_KEY' AS rule, 'id_user' AS detail FROM participant c WHERE c.id_user IS NOT NULL AND NOT EXISTS (SELECT 1 FROM user_account p WHERE p.id_user = c.id_user)
UNION ALL
SELECT 'booking' AS table_name, coalesce(CAST(c.id_booking AS VARCHAR), '') AS row_key, 'FOREIGN_KEY' AS rule, 'id_user' AS detail FROM booking c WHERE c.id_user IS NOT NULL AND NOT EXISTS (SELECT 1 FROM user_account p WHERE p.id_user = c.id_user)
UNION ALL
SELECT 'registration' AS table_name, coalesce(CAST(c.id_participant AS VARCHAR), '') || '|' || coalesce(CAST(c.id_event AS VARCHAR), '') AS row_key, 'FOREIGN_KEY' AS rule, 'id_participant' AS detail FROM registration c WHERE c.id_participant IS NOT NULL AND NOT EXISTS (SELECT 1 FROM participant p WHERE p.id_participant = c.id_participant)
UNION ALL
SELECT 'registration' AS table_name, coalesce(CAST(c.id_participant AS VARCHAR), '') || '|' || coalesce(CAST(c.id_event AS VARCHAR), '') AS row_key, 'FOREIGN_KEY' AS rule, 'id_event' AS detail FROM registration c WHERE c.id_event IS NOT NULL AND NOT EXISTS (SELECT 1 FROM showing p WHERE p.id_event = c.id_event)
UNION ALL
SELECT 'registration' AS table_name, coalesce(CAST(c.id_participant AS VARCHAR), '') || '|' || coalesce(CAST(c.id_event AS VARCHAR), '') AS row_key, 'FOREIGN_KEY' AS rule, 'id_booking' AS detail FROM registration c WHERE c.id_booking IS NOT NULL AND NOT EXISTS (SELECT 1 FROM booking p WHERE p.id_booking = c.id_booking)
UNION ALL
SELECT 'sponsorship' AS table_name, coalesce(CAST(c.id_sponsor AS VARCHAR), '') || '|' || coalesce(CAST(c.id_event AS VARCHAR), '') AS row_key, 'FOREIGN_KEY' AS rule, 'id_sponsor' AS detail FROM sponsorship c WHERE c.id_sponsor IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sponsor p WHERE p.id_sponsor = c.id_sponsor)
UNION ALL
SELECT 'sponsorship' AS table_name, coalesce(CAST(c.id_sponsor AS VARCHAR), '') || '|' || coalesce(CAST(c.id_event AS VARCHAR), '') AS row_key, 'FOREIGN_KEY' AS rule, 'id_event' AS detail FROM sponsorship c WHERE c.id_event IS NOT NULL AND NOT EXISTS (SELECT 1 FROM showing p WHERE p.id_event = c.id_event)
)
UNION ALL
SELECT 'showing', CAST(s.id_event AS VARCHAR), 'EXCEEDS_VENUE', 'EXCEEDS_VENUE'
FROM showing s JOIN venue v USING (id_location) WHERE s.max_seats > v.capacity
UNION ALL
SELECT 'showing', CAST(s.id_event AS VARCHAR), 'OVERSOLD', 'OVERSOLD'
FROM showing s JOIN (SELECT id_event, count(*) AS n FROM (SELECT DISTINCT id_participant, id_event FROM registration) GROUP BY id_event) t USING (id_event)
WHERE t.n > s.max_seats
UNION ALL
SELECT 'registration', CAST(t.id_participant AS VARCHAR) || '|' || CAST(t.id_event AS VARCHAR), 'UNDER_AGE', 'UNDER_AGE'
FROM (SELECT DISTINCT id_participant, id_event, registration_date FROM registration) t
JOIN participant p USING (id_participant) JOIN showing s ON s.id_event = t.id_event
WHERE (year(t.registration_date) - year(p.birth_date)
       - CASE WHEN month(t.registration_date) * 100 + day(t.registration_date) < month(p.birth_date) * 100 + day(p.birth_date) THEN 1 ELSE 0 END) < s.min_age
UNION ALL
SELECT 'sponsorship', CAST(c.id_sponsor AS VARCHAR) || '|' || CAST(c.id_event AS VARCHAR), 'ENDS_BEFORE_EVENT', 'ENDS_BEFORE_EVENT'
FROM sponsorship c JOIN showing s USING (id_event) WHERE c.contract_end_date < s.event_date
UNION ALL
SELECT 'participant', CAST(id_participant AS VARCHAR), 'FUTURE_BIRTH_DATE', 'FUTURE_BIRTH_DATE'
FROM participant WHERE birth_date > DATE '2026-06-01'
UNION ALL
SELECT 'booking', CAST(b.id_booking AS VARCHAR), 'TOTAL_MISMATCH', 'TOTAL_MISMATCH'
FROM booking b LEFT JOIN (SELECT id_booking, sum(purchase_price) AS s FROM (SELECT DISTINCT id_participant, id_event, id_booking, purchase_price FROM registration) GROUP BY id_booking) t USING (id_booking)
WHERE b.total_amount <> coalesce(t.s, 0)
)
