-- Distinct export events per (user, format, source) read from the JSON details.
WITH ev AS (SELECT DISTINCT id, usuario, quando, CASE WHEN json_valid(detalhe) THEN detalhe ELSE '{}' END AS j
            FROM eventos WHERE tipo = 'exportou'),
ex AS (SELECT id, usuario, quando,
              CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.formato') END AS formato,
              CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.fonte') END AS fonte
       FROM ev)
SELECT usuario, formato, fonte, count(*) AS exportacoes, max(quando) AS ultima FROM ex GROUP BY 1, 2, 3
