-- Promotion of the newest publication over the previous one when the sample-sized gate passes.
WITH w AS (SELECT e.uf, em.razao_social FROM estabelecimentos e LEFT JOIN empresas em ON em.cnpj_basico = e.cnpj_basico LEFT JOIN simples s ON s.cnpj_basico = e.cnpj_basico WHERE e.referencia = (SELECT max(referencia) FROM estabelecimentos)),
g AS (SELECT count(*) >= 1 AND count(DISTINCT uf) >= 20
             AND 100.0 * count(*) FILTER (WHERE razao_social IS NOT NULL AND razao_social <> '') >= 90.0 * count(*) AS ok FROM w),
r AS (SELECT (SELECT max(referencia) FROM estabelecimentos) AS novo, (SELECT max(referencia) FROM estabelecimentos WHERE referencia < (SELECT max(referencia) FROM estabelecimentos)) AS antes)
SELECT antes AS atual_antes, CASE WHEN ok AND novo <> antes THEN novo ELSE antes END AS atual_depois,
       CASE WHEN ok AND novo <> antes THEN antes ELSE NULL END AS anterior_depois,
       (ok AND novo <> antes) AS promovida
FROM g, r
