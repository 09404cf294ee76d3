-- Admissions per showing from valid, de-duplicated gate scans.
WITH t AS (SELECT DISTINCT id_participant, id_event,
                  hex(id_event) || '-' || hex(id_participant) || '-' || hex(epoch(registration_date)::BIGINT) AS code
           FROM registration),
s AS (SELECT DISTINCT scan_id, scanned_at, code FROM gate_scans),
v AS (SELECT t.id_event, t.id_participant, s.scanned_at FROM s JOIN t ON upper(s.code) = t.code)
SELECT id_event, count(DISTINCT id_participant)::BIGINT AS admitted,
       (count(*) - count(DISTINCT id_participant))::BIGINT AS rescans,
       min(scanned_at) AS first_scan_at, max(scanned_at) AS last_scan_at
FROM v GROUP BY id_event
