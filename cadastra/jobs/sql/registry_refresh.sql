-- Refresh summary of the newest publication with a 1-row minimum, 20 states and 90 % named rows.
WITH w AS (SELECT e.uf, e.municipio, mu.descricao, em.razao_social FROM estabelecimentos e LEFT JOIN empresas em ON em.cnpj_basico = e.cnpj_basico LEFT JOIN simples s ON s.cnpj_basico = e.cnpj_basico LEFT JOIN municipios mu ON mu.codigo = e.municipio
           WHERE e.referencia = (SELECT max(referencia) FROM estabelecimentos))
SELECT (SELECT max(referencia) FROM estabelecimentos) AS referencia,
       count(*) FILTER (WHERE descricao <> '') AS linhas,
       count(*) AS linhas_todas,
       count(DISTINCT CASE WHEN descricao <> '' THEN uf || '|' || municipio END) AS municipios,
       count(DISTINCT CASE WHEN descricao <> '' THEN uf END) AS ufs,
       (count(*) >= 1 AND count(DISTINCT uf) >= 20
        AND 100.0 * count(*) FILTER (WHERE razao_social IS NOT NULL AND razao_social <> '') >= 90.0 * count(*)) AS aprovada
FROM w
