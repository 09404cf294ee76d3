-- Sets of address-book entries that are the same person.
SELECT min(id_participant) AS first_id, id_user, birth_date, count(*)::BIGINT AS size,
       list_sort(list(id_participant)) AS ids
FROM participant
WHERE name IS NOT NULL AND surname IS NOT NULL AND birth_date IS NOT NULL AND id_user IS NOT NULL
GROUP BY id_user, birth_date, lower(strip_accents(translate(name, 'øØłŁ', 'oOlL'))),
         lower(strip_accents(translate(surname, 'øØłŁ', 'oOlL')))
HAVING count(*) >= 2
