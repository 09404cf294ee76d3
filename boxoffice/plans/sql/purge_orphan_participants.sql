-- People who lose their last ticket to the cancellation requests.
WITH t AS (SELECT DISTINCT id_participant, id_event FROM registration),
q AS (SELECT DISTINCT id_participant, id_event FROM ticket_requests WHERE kind = 'unregister'),
gone AS (SELECT t.* FROM t JOIN q USING (id_participant, id_event)),
kept AS (SELECT * FROM t EXCEPT SELECT * FROM gone)
SELECT id_participant, count(*)::BIGINT AS tickets_removed FROM gone
WHERE id_participant NOT IN (SELECT id_participant FROM kept)
GROUP BY id_participant
