-- Enriched rows with a municipality name, counted per (uf, code).
SELECT e.uf, e.municipio AS municipio_codigo, mu.descricao AS municipio,
       upper(translate(coalesce(mu.descricao,''), 'ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝàáâãäåçèéêëìíîïñòóôõöùúûüýÿ', 'AAAAAACEEEEIIIINOOOOOUUUUYaaaaaaceeeeiiiinooooouuuuyy')) AS municipio_norm, count(*) AS qtd_empresas
FROM estabelecimentos e LEFT JOIN empresas em ON em.cnpj_basico = e.cnpj_basico LEFT JOIN simples s ON s.cnpj_basico = e.cnpj_basico JOIN municipios mu ON mu.codigo = e.municipio
WHERE e.referencia = (SELECT max(referencia) FROM estabelecimentos) AND mu.descricao <> ''
GROUP BY 1, 2, 3 ORDER BY e.uf, mu.descricao
