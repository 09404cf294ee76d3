-- Guests and first and last surname in list order per showing of 2026-06-02.
WITH t AS (SELECT DISTINCT id_participant, id_event FROM registration),
g AS (SELECT t.id_event, t.id_participant, p.name, p.surname
      FROM t JOIN participant p USING (id_participant) JOIN user_account u ON u.id_user = p.id_user
      JOIN showing s ON s.id_event = t.id_event WHERE s.event_date = DATE '2026-06-02')
SELECT id_event, count(*)::BIGINT AS guests,
       arg_min(surname, [lower(strip_accents(translate(surname, 'øØłŁ', 'oOlL'))), lower(strip_accents(translate(name, 'øØłŁ', 'oOlL'))), id_participant::VARCHAR]) AS first_surname,
       arg_max(surname, [lower(strip_accents(translate(surname, 'øØłŁ', 'oOlL'))), lower(strip_accents(translate(name, 'øØłŁ', 'oOlL'))), id_participant::VARCHAR]) AS last_surname
FROM g GROUP BY id_event
