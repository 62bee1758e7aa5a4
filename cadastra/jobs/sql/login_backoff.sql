-- Wait still owed at 2026-07-31 00:00 per (trimmed user, ip) pair, brute force.
WITH a AS (SELECT trim(usuario) AS u, ip, quando, sucesso FROM tentativas),
pairs AS (SELECT DISTINCT u, ip FROM a),
f AS (SELECT p.u, p.ip,
             (SELECT count(*) FROM a WHERE sucesso = 0 AND quando > TIMESTAMP '2026-07-31 00:00:00' - INTERVAL 1 HOUR AND quando <= TIMESTAMP '2026-07-31 00:00:00'
                AND (a.u = p.u OR (p.ip <> '' AND a.ip = p.ip))) AS falhas,
             (SELECT max(quando) FROM a WHERE sucesso = 0 AND quando <= TIMESTAMP '2026-07-31 00:00:00'
                AND (a.u = p.u OR (p.ip <> '' AND a.ip = p.ip))) AS last
      FROM pairs p),
w AS (SELECT u, ip, falhas,
             CASE WHEN falhas < 5 THEN 0
                  ELSE greatest(0, floor(least(pow(2, falhas - 2), 900) - epoch(TIMESTAMP '2026-07-31 00:00:00' - last)))::BIGINT END AS espera
      FROM f)
SELECT u AS usuario, ip, falhas, espera FROM w WHERE espera > 0
