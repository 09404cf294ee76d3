-- Rows read, exact repeats and rows breaking column rules per state table.
SELECT table_name, rows_in, repeats, quarantined, (rows_in - repeats - quarantined)::BIGINT AS rows_out FROM (
SELECT 'venue' AS table_name, (SELECT count(*) FROM venue)::BIGINT AS rows_in, ((SELECT count(*) FROM venue) - (SELECT count(*) FROM (SELECT DISTINCT * FROM venue)))::BIGINT AS repeats, (SELECT count(*) FROM (SELECT DISTINCT * FROM venue) WHERE coalesce(id_location IS NULL, false) OR coalesce(id_location < 0 OR id_location > 4294967295, false) OR coalesce(name IS NULL, false) OR coalesce(length(name) > 100, false) OR coalesce(capacity IS NULL, false) OR coalesce(capacity < 0 OR capacity > 4294967295, false) OR coalesce(address IS NULL, false) OR coalesce(length(address) > 150, false) OR coalesce(city IS NULL, false) OR coalesce(length(city) > 50, false))::BIGINT AS quarantined
UNION ALL
SELECT 'sponsor' AS table_name, (SELECT count(*) FROM sponsor)::BIGINT AS rows_in, ((SELECT count(*) FROM sponsor) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sponsor)))::BIGINT AS repeats, (SELECT count(*) FROM (SELECT DISTINCT * FROM sponsor) WHERE coalesce(id_sponsor IS NULL, false) OR coalesce(id_sponsor < 0 OR id_sponsor > 4294967295, false) OR coalesce(sponsor_name IS NULL, false) OR coalesce(length(sponsor_name) > 100, false) OR coalesce(contact IS NULL, false) OR coalesce(length(contact) > 100, false))::BIGINT AS quarantined
UNION ALL
SELECT 'showing' AS table_name, (SELECT count(*) FROM showing)::BIGINT AS rows_in, ((SELECT count(*) FROM showing) - (SELECT count(*) FROM (SELECT DISTINCT * FROM showing)))::BIGINT AS repeats, (SELECT count(*) FROM (SELECT DISTINCT * FROM showing) WHERE coalesce(id_event IS NULL, false) OR coalesce(id_event < 0 OR id_event > 4294967295, false) OR coalesce(title IS NULL, false) OR coalesce(length(title) > 150, false) OR coalesce(event_date IS NULL, false) OR coalesce(event_start_time IS NULL, false) OR coalesce(NOT regexp_full_match(event_start_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), false) OR coalesce(event_end_time IS NULL, false) OR coalesce(NOT regexp_full_match(event_end_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), false) OR coalesce(description IS NULL, false) OR coalesce(max_seats IS NULL, false) OR coalesce(max_seats < 0 OR max_seats > 4294967295, false) OR coalesce(ticket_price IS NULL, false) OR coalesce(abs(ticket_price) >= 100000000, false) OR coalesce(min_age IS NULL, false) OR coalesce(min_age < 0 OR min_age > 4294967295, false) OR coalesce(id_location IS NULL, false) OR coalesce(id_location < 0 OR id_location > 4294967295, false))::BIGINT AS quarantined
UNION ALL
SELECT 'user_account' AS table_name, (SELECT count(*) FROM user_account)::BIGINT AS rows_in, ((SELECT count(*) FROM user_account) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_account)))::BIGINT AS repeats, (SELECT count(*) FROM (SELECT DISTINCT * FROM user_account) WHERE coalesce(id_user IS NULL, false) OR coalesce(id_user < 0 OR id_user > 4294967295, false) OR coalesce(login_email IS NULL, false) OR coalesce(length(login_email) > 100, false) OR coalesce(password_hash IS NULL, false) OR coalesce(length(password_hash) > 255, false))::BIGINT AS quarantined
UNION ALL
SELECT 'participant' AS table_name, (SELECT count(*) FROM participant)::BIGINT AS rows_in, ((SELECT count(*) FROM participant) - (SELECT count(*) FROM (SELECT DISTINCT * FROM participant)))::BIGINT AS repeats, (SELECT count(*) FROM (SELECT DISTINCT * FROM participant) WHERE coalesce(id_participant IS NULL, false) OR coalesce(id_participant < 0 OR id_participant > 4294967295, false) OR coalesce(name IS NULL, false) OR coalesce(length(name) > 50, false) OR coalesce(surname IS NULL, false) OR coalesce(length(surname) > 50, false) OR coalesce(birth_date IS NULL, false) OR coalesce(contact_email IS NULL, false) OR coalesce(length(contact_email) > 100, false) OR coalesce(id_user IS NULL, false) OR coalesce(id_user < 0 OR id_user > 4294967295, false))::BIGINT AS quarantined
UNION ALL
SELECT 'booking' AS table_name, (SELECT count(*) FROM booking)::BIGINT AS rows_in, ((SELECT count(*) FROM booking) - (SELECT count(*) FROM (SELECT DISTINCT * FROM booking)))::BIGINT AS repeats, (SELECT count(*) FROM (SELECT DISTINCT * FROM booking) WHERE coalesce(id_booking IS NULL, false) OR coalesce(id_booking < 0 OR id_booking > 4294967295, false) OR coalesce(total_amount IS NULL, false) OR coalesce(abs(total_amount) >= 100000000, false) OR coalesce(id_user IS NULL, false) OR coalesce(id_user < 0 OR id_user > 4294967295, false))::BIGINT AS quarantined
UNION ALL
SELECT 'registration' AS table_name, (SELECT count(*) FROM registration)::BIGINT AS rows_in, ((SELECT count(*) FROM registration) - (SELECT count(*) FROM (SELECT DISTINCT * FROM registration)))::BIGINT AS repeats, (SELECT count(*) FROM (SELECT DISTINCT * FROM registration) WHERE coalesce(id_participant IS NULL, false) OR coalesce(id_participant < 0 OR id_participant > 4294967295, false) OR coalesce(id_event IS NULL, false) OR coalesce(id_event < 0 OR id_event > 4294967295, false) OR coalesce(id_booking IS NULL, false) OR coalesce(id_booking < 0 OR id_booking > 4294967295, false) OR coalesce(registration_date IS NULL, false) OR coalesce(purchase_price IS NULL, false) OR coalesce(abs(purchase_price) >= 100000000, false))::BIGINT AS quarantined
UNION ALL
SELECT 'sponsorship' AS table_name, (SELECT count(*) FROM sponsorship)::BIGINT AS rows_in, ((SELECT count(*) FROM sponsorship) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sponsorship)))::BIGINT AS repeats, (SELECT count(*) FROM (SELECT DISTINCT * FROM sponsorship) WHERE coalesce(id_sponsor IS NULL, false) OR coalesce(id_sponsor < 0 OR id_sponsor > 4294967295, false) OR coalesce(id_event IS NULL, false) OR coalesce(id_event < 0 OR id_event > 4294967295, false) OR coalesce(contract_value IS NULL, false) OR coalesce(abs(contract_value) >= 100000000, false) OR coalesce(contract_start_date IS NULL, false) OR coalesce(contract_end_date IS NULL, false) OR coalesce(length(sponsor_level) > 50, false))::BIGINT AS quarantined
)
