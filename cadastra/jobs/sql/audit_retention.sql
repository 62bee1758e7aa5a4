-- Distinct audit events at or after 2026-07-31 00:00 minus 180 days.
SELECT DISTINCT id, quando, tipo, usuario, ip, detalhe FROM eventos WHERE quando >= TIMESTAMP '2026-07-31 00:00:00' - INTERVAL 180 DAY
