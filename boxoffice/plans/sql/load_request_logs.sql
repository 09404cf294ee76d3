-- Requests, repeated deliveries and late arrivals per log and kind.
WITH t AS (SELECT 'ticket_requests' AS log_name, request_id AS id, requested_at AS ts, kind FROM ticket_requests
           UNION ALL SELECT 'contract_requests', request_id, requested_at, kind FROM contract_requests
           UNION ALL SELECT 'credential_changes', request_id, requested_at, NULL FROM credential_changes
           UNION ALL SELECT 'gate_scans', scan_id, scanned_at, NULL FROM gate_scans),
d AS (SELECT DISTINCT ON (log_name, id) * FROM t),
l AS (SELECT *, ts < max(ts) OVER (PARTITION BY log_name ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS late FROM d),
raw AS (SELECT log_name, kind, count(*) AS n FROM t GROUP BY ALL)
SELECT l.log_name, l.kind, count(*)::BIGINT AS requests, (any_value(raw.n) - count(*))::BIGINT AS repeats,
       count(*) FILTER (WHERE late)::BIGINT AS late
FROM l JOIN raw ON raw.log_name = l.log_name AND raw.kind IS NOT DISTINCT FROM l.kind
GROUP BY l.log_name, l.kind
