-- Failures per trimmed user and per address in 1-hour windows starting each minute, five or more.
WITH f AS (SELECT 'usuario' AS chave_tipo, trim(usuario) AS chave, quando FROM tentativas WHERE sucesso = 0 AND trim(usuario) <> ''
           UNION ALL SELECT 'ip', ip, quando FROM tentativas WHERE sucesso = 0 AND ip <> ''),
w AS (SELECT chave_tipo, chave, date_trunc('minute', quando) - (k * INTERVAL 1 MINUTE) AS s FROM f, range(0, 60) r(k)),
c AS (SELECT chave_tipo, chave, s, count(*) AS falhas FROM w GROUP BY chave_tipo, chave, s HAVING count(*) >= 5)
SELECT chave_tipo, chave, s::TIMESTAMP AS inicio, (s + INTERVAL 1 HOUR)::TIMESTAMP AS fim, falhas FROM c
