-- Guest list of every showing with ages, codes and the holder's account login.
WITH t AS (SELECT DISTINCT * FROM registration)
SELECT t.id_event, t.id_participant, p.name, p.surname, p.birth_date,
       (2026 - year(p.birth_date) - CASE WHEN 601 < month(p.birth_date) * 100 + day(p.birth_date) THEN 1 ELSE 0 END)::BIGINT AS age,
       hex(t.id_event) || '-' || hex(t.id_participant) || '-' || hex(epoch(t.registration_date)::BIGINT) AS ticket_code,
       t.registration_date, u.login_email AS buyer_email
FROM t JOIN participant p USING (id_participant) JOIN user_account u ON u.id_user = p.id_user
