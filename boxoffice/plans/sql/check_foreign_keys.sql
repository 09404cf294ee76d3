-- Child rows whose parent row is missing.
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
