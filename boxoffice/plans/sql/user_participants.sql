-- Every account's address book with ages on the business day.
SELECT id_user, id_participant, name, surname, birth_date,
       (2026 - year(birth_date) - CASE WHEN 601 < month(birth_date) * 100 + day(birth_date) THEN 1 ELSE 0 END)::BIGINT AS age,
       contact_email
FROM participant
