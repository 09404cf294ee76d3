-- People born after the business day.
SELECT id_participant, CASE WHEN birth_date > DATE '2026-06-01' THEN 'FUTURE_BIRTH_DATE' END AS reason
FROM participant
