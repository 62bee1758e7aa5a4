-- Distinct events per type in every 24-hour window starting on a whole hour that contains them.
WITH ev AS (SELECT DISTINCT id, quando, tipo FROM eventos),
w AS (SELECT tipo, date_trunc('hour', quando) - (k * INTERVAL 1 HOUR) AS s FROM ev, range(0, 24) r(k)),
c AS (SELECT tipo, s, count(*) AS n FROM w GROUP BY tipo, s)
SELECT tipo, s::TIMESTAMP AS inicio, (s + INTERVAL 24 HOUR)::TIMESTAMP AS fim, n FROM c
