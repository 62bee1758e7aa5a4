-- New current rows per (uf, municipality) with the municipality name.
SELECT e.uf, e.municipio, mu.descricao AS municipio_nome, count(*) AS novas,
       count(*) FILTER (WHERE e.situacao_cadastral = '02') AS ativas
FROM (SELECT * FROM estabelecimentos e WHERE e.referencia = (SELECT max(referencia) FROM estabelecimentos) AND NOT EXISTS (SELECT 1 FROM estabelecimentos p WHERE p.referencia = (SELECT max(referencia) FROM estabelecimentos WHERE referencia < (SELECT max(referencia) FROM estabelecimentos)) AND p.cnpj_basico || p.cnpj_ordem || p.cnpj_dv = e.cnpj_basico || e.cnpj_ordem || e.cnpj_dv)) e LEFT JOIN municipios mu ON mu.codigo = e.municipio GROUP BY 1, 2, 3
