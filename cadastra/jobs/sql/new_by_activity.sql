-- New active current rows per primary activity with its description.
SELECT e.cnae_principal, cn.descricao AS cnae_descricao, count(*) AS novas
FROM (SELECT * FROM estabelecimentos e WHERE e.referencia = (SELECT max(referencia) FROM estabelecimentos) AND NOT EXISTS (SELECT 1 FROM estabelecimentos p WHERE p.referencia = (SELECT max(referencia) FROM estabelecimentos WHERE referencia < (SELECT max(referencia) FROM estabelecimentos)) AND p.cnpj_basico || p.cnpj_ordem || p.cnpj_dv = e.cnpj_basico || e.cnpj_ordem || e.cnpj_dv) AND e.situacao_cadastral = '02') e LEFT JOIN cnaes cn ON cn.codigo = e.cnae_principal GROUP BY 1, 2
