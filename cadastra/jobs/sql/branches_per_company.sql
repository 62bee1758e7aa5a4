-- Per root of the current publication: establishments, active, states, head office, name.
SELECT e.cnpj_basico, (SELECT min(razao_social) FROM empresas em WHERE em.cnpj_basico = e.cnpj_basico AND razao_social <> '') AS razao_social,
       count(DISTINCT e.cnpj_basico || e.cnpj_ordem || e.cnpj_dv) AS estabelecimentos,
       count(DISTINCT CASE WHEN e.situacao_cadastral = '02' THEN e.cnpj_basico || e.cnpj_ordem || e.cnpj_dv END) AS ativos,
       count(DISTINCT e.uf) AS ufs, coalesce(bool_or(e.matriz_filial = '1'), false) AS tem_matriz
FROM estabelecimentos e WHERE e.referencia = (SELECT max(referencia) FROM estabelecimentos) GROUP BY e.cnpj_basico
