-- Swap requests whose target differs in title or current price.
WITH r AS (SELECT DISTINCT ON (request_id) request_id, old_id_event, new_id_event
           FROM ticket_requests WHERE kind = 'swap')
SELECT r.request_id,
       CASE WHEN lower(strip_accents(translate(o.title, 'øØłŁ', 'oOlL'))) <> lower(strip_accents(translate(n.title, 'øØłŁ', 'oOlL'))) THEN 'TITLE_DIFFERS'
            WHEN o.ticket_price <> n.ticket_price THEN 'PRICE_DIFFERS' END AS reason
FROM r LEFT JOIN showing o ON o.id_event = r.old_id_event LEFT JOIN showing n ON n.id_event = r.new_id_event
