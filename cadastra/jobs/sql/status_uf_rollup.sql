-- Per state: index entries and enriched rows with '.' thousands text.
WITH idx AS (SELECT e.uf, e.municipio, count(*) AS n FROM estabelecimentos e LEFT JOIN empresas em ON em.cnpj_basico = e.cnpj_basico LEFT JOIN simples s ON s.cnpj_basico = e.cnpj_basico JOIN municipios mu ON mu.codigo = e.municipio
             WHERE e.referencia = (SELECT max(referencia) FROM estabelecimentos) AND mu.descricao <> '' GROUP BY 1, 2)
SELECT uf, count(*) AS municipios, sum(n)::BIGINT AS empresas,
       replace(format('{:,}', sum(n)::BIGINT), ',', '.') AS empresas_txt
FROM idx GROUP BY uf ORDER BY empresas DESC
