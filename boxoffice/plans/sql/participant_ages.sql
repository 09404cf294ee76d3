-- Completed years of every person on the business day.
SELECT id_participant,
       (2026 - year(birth_date) - CASE WHEN 601 < month(birth_date) * 100 + day(birth_date) THEN 1 ELSE 0 END)::BIGINT AS age
FROM participant
