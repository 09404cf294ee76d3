-- Every account erased with its address book unless bookings or held tickets block it.
WITH booked AS (SELECT DISTINCT id_user FROM booking),
holds AS (SELECT DISTINCT p.id_user FROM registration r JOIN participant p USING (id_participant)),
people AS (SELECT id_user, count(DISTINCT id_participant) AS n FROM participant GROUP BY id_user),
d AS (SELECT u.id_user,
             CASE WHEN u.id_user IN (SELECT id_user FROM booked) THEN 'HAS_BOOKING'
                  WHEN u.id_user IN (SELECT id_user FROM holds) THEN 'HAS_TICKET' END AS reason
      FROM (SELECT DISTINCT id_user FROM user_account) u)
SELECT d.id_user, d.reason IS NULL AS erased, d.reason,
       CASE WHEN d.reason IS NULL THEN coalesce(people.n, 0) ELSE 0 END::BIGINT AS participants_removed
FROM d LEFT JOIN people USING (id_user)
