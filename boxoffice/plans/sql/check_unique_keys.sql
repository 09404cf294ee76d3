-- Rows sharing a primary or unique key with another row.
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
