-- Groups seated in request order per showing; a refused group takes no seats.
WITH RECURSIVE r AS (
  SELECT DISTINCT ON (request_id) request_id, id_event, payload FROM ticket_requests
  WHERE kind = 'group_ids' AND json_valid(payload) AND json_type(payload::JSON) = 'ARRAY'),
el AS (SELECT r.request_id, r.id_event, unnest(range(json_array_length(payload::JSON)::BIGINT)) AS pos, payload::JSON AS j FROM r),
v AS (SELECT request_id, id_event, pos,
             CASE WHEN regexp_full_match(j ->> ('$[' || pos || ']'), '-?[0-9]{1,19}')
                       AND json_type(j, '$[' || pos || ']') IN ('UBIGINT', 'BIGINT', 'VARCHAR')
                  THEN try_cast(j ->> ('$[' || pos || ']') AS BIGINT) END AS m FROM el),
bad AS (SELECT DISTINCT request_id FROM v WHERE m IS NULL),
g AS (SELECT r.request_id, r.id_event,
             coalesce((SELECT list_sort(list(DISTINCT v.m)) FROM v WHERE v.request_id = r.request_id), []::BIGINT[]) AS members
      FROM r WHERE r.request_id NOT IN (SELECT request_id FROM bad)
        AND r.id_event IN (SELECT id_event FROM showing)),
sold AS (SELECT id_event, count(*) AS n FROM (SELECT DISTINCT id_participant, id_event FROM registration) GROUP BY id_event),
f AS (SELECT s.id_event, s.max_seats - coalesce(sold.n, 0) AS free FROM showing s LEFT JOIN sold USING (id_event)),
o AS (SELECT g.*, f.free, row_number() OVER (PARTITION BY g.id_event ORDER BY g.request_id) AS k
      FROM g JOIN f USING (id_event)),
fold AS (
  SELECT id_event, k, request_id,
         (len(members) = 0 OR len(members) <= free) AS accepted,
         CASE WHEN len(members) = 0 OR len(members) <= free THEN free - len(members) ELSE free END AS left_after,
         CASE WHEN len(members) = 0 OR len(members) <= free THEN members ELSE []::BIGINT[] END AS seated
  FROM o WHERE k = 1
  UNION ALL
  SELECT o.id_event, o.k, o.request_id,
         (len(o.members) = 0 OR (len(o.members) <= fold.left_after AND len(list_intersect(o.members, fold.seated)) = 0)),
         CASE WHEN len(o.members) = 0 OR (len(o.members) <= fold.left_after AND len(list_intersect(o.members, fold.seated)) = 0)
              THEN fold.left_after - len(o.members) ELSE fold.left_after END,
         CASE WHEN len(o.members) = 0 OR (len(o.members) <= fold.left_after AND len(list_intersect(o.members, fold.seated)) = 0)
              THEN list_concat(fold.seated, o.members) ELSE fold.seated END
  FROM fold JOIN o ON o.id_event = fold.id_event AND o.k = fold.k + 1)
SELECT request_id, id_event, accepted, left_after::BIGINT AS seats_left FROM fold
