-- Rows breaking the row checks.
SELECT DISTINCT * FROM (
SELECT 'showing' AS table_name, coalesce(CAST(id_event AS VARCHAR), '') AS row_key, 'CHECK' AS rule, 'ticket_price' AS detail FROM showing WHERE ticket_price < 0
UNION ALL
SELECT 'user_account' AS table_name, coalesce(CAST(id_user AS VARCHAR), '') AS row_key, 'CHECK' AS rule, 'login_email' AS detail FROM user_account WHERE NOT contains(login_email, '@')
UNION ALL
SELECT 'participant' AS table_name, coalesce(CAST(id_participant AS VARCHAR), '') AS row_key, 'CHECK' AS rule, 'contact_email' AS detail FROM participant WHERE NOT contains(contact_email, '@')
UNION ALL
SELECT 'sponsorship' AS table_name, coalesce(CAST(id_sponsor AS VARCHAR), '') || '|' || coalesce(CAST(id_event AS VARCHAR), '') AS row_key, 'CHECK' AS rule, 'contract_dates' AS detail FROM sponsorship WHERE contract_end_date < contract_start_date
)
