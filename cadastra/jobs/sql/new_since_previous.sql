-- Active SP rows whose id is absent from the previous publication, newest first
-- (company name breaks ties between company rows of one id).
SELECT e.cnpj_basico || e.cnpj_ordem || e.cnpj_dv AS cnpj_numerico, em.razao_social, e.uf,
       CASE WHEN regexp_full_match(e.data_inicio_atividade, '[0-9]{8}') THEN try_strptime(e.data_inicio_atividade, '%Y%m%d')::DATE END AS data_abertura,
       false AS aproximado
FROM estabelecimentos e LEFT JOIN empresas em ON em.cnpj_basico = e.cnpj_basico LEFT JOIN simples s ON s.cnpj_basico = e.cnpj_basico WHERE e.referencia = (SELECT max(referencia) FROM estabelecimentos) AND e.uf = 'SP' AND e.situacao_cadastral = '02' AND NOT EXISTS (SELECT 1 FROM estabelecimentos p WHERE p.referencia = (SELECT max(referencia) FROM estabelecimentos WHERE referencia < (SELECT max(referencia) FROM estabelecimentos)) AND p.cnpj_basico || p.cnpj_ordem || p.cnpj_dv = e.cnpj_basico || e.cnpj_ordem || e.cnpj_dv)
ORDER BY data_abertura DESC NULLS LAST, cnpj_numerico, razao_social NULLS LAST
