-- Failures of each attempt's user or address in the preceding hour, by brute-force self-join.
WITH a AS (SELECT id, trim(usuario) AS u, ip, epoch(quando)::BIGINT AS s, sucesso FROM tentativas),
m AS (SELECT x.id, count(y.id) AS falhas, max(y.s) AS last, any_value(x.s) AS s
      FROM a x LEFT JOIN a y ON y.sucesso = 0 AND y.s > x.s - 3600 AND y.s < x.s
                           AND (y.u = x.u OR (x.ip <> '' AND y.ip = x.ip))
      GROUP BY x.id)
SELECT id, falhas, (falhas >= 5 AND s - last < least(pow(2, falhas - 2), 900)) AS bloqueada FROM m
