-- Each user's live sessions at the end of July 2026, with counts of live sessions and unused codes.
SELECT u.id AS usuario_id, u.usuario, s.token, s.expira_em,
       s.expira_em IS NOT NULL AND u.ativo = 1 AS aceita,
       (SELECT count(*) FROM codigos c WHERE c.usuario_id = u.id AND c.usado_em IS NULL) AS codigos,
       (SELECT count(*) FROM sessoes x WHERE x.usuario_id = u.id AND x.expira_em > TIMESTAMP '2026-07-31') AS sessoes
FROM usuarios u LEFT JOIN sessoes s ON s.usuario_id = u.id AND s.expira_em > TIMESTAMP '2026-07-31'
