-- Distinct events per type after 2026-07-31 00:00 minus 24 hours.
SELECT tipo, count(DISTINCT id) AS n FROM eventos WHERE quando > TIMESTAMP '2026-07-31 00:00:00' - INTERVAL 24 HOUR GROUP BY tipo
