-- Index-covered enriched rows beside all enriched rows.
WITH w AS (SELECT e.uf, e.municipio, mu.descricao FROM estabelecimentos e LEFT JOIN empresas em ON em.cnpj_basico = e.cnpj_basico LEFT JOIN simples s ON s.cnpj_basico = e.cnpj_basico LEFT JOIN municipios mu ON mu.codigo = e.municipio
           WHERE e.referencia = (SELECT max(referencia) FROM estabelecimentos))
SELECT (SELECT count(*) FROM (SELECT DISTINCT uf, municipio FROM w WHERE descricao <> '')) AS entradas,
       count(*) FILTER (WHERE descricao <> '') AS no_indice, count(*) AS total,
       count(*) - count(*) FILTER (WHERE descricao <> '') AS sem_municipio
FROM w
