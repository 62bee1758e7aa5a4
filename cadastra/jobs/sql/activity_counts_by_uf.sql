-- Active current rows and distinct roots per (uf, activity).
SELECT e.uf, e.cnae_principal, cn.descricao AS cnae_descricao, count(*) AS ativas, count(DISTINCT e.cnpj_basico) AS raizes
FROM estabelecimentos e LEFT JOIN cnaes cn ON cn.codigo = e.cnae_principal
WHERE e.referencia = (SELECT max(referencia) FROM estabelecimentos) AND e.situacao_cadastral = '02' GROUP BY 1, 2, 3
