-- For every parent row: deletable, or the child tables that block it.
WITH refs AS (
  SELECT 'venue' AS t, id_location AS id, 'showing' AS child FROM showing
  UNION SELECT 'user_account', id_user, 'booking' FROM booking
  UNION SELECT 'participant', id_participant, 'registration' FROM registration
  UNION SELECT 'showing', id_event, 'registration' FROM registration
  UNION SELECT 'booking', id_booking, 'registration' FROM registration
  UNION SELECT 'sponsor', id_sponsor, 'sponsorship' FROM sponsorship
  UNION SELECT 'showing', id_event, 'sponsorship' FROM sponsorship),
b AS (SELECT t, id, list_sort(list(DISTINCT child)) AS blocked FROM refs WHERE id IS NOT NULL GROUP BY t, id),
p AS (SELECT 'venue' AS t, id_location AS id FROM venue UNION SELECT 'sponsor', id_sponsor FROM sponsor
      UNION SELECT 'showing', id_event FROM showing UNION SELECT 'user_account', id_user FROM user_account
      UNION SELECT 'participant', id_participant FROM participant UNION SELECT 'booking', id_booking FROM booking)
SELECT p.t AS table_name, p.id, b.blocked IS NULL AS deletable, coalesce(b.blocked, []::VARCHAR[]) AS blocked_by
FROM p LEFT JOIN b USING (t, id)
