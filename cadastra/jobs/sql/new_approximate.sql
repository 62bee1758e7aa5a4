-- Active SP rows opened on or after 2026-07-10 minus 180 days.
SELECT * FROM (
  SELECT e.cnpj_basico || e.cnpj_ordem || e.cnpj_dv AS cnpj_numerico, em.razao_social,
         CASE WHEN regexp_full_match(e.data_inicio_atividade, '[0-9]{8}') THEN try_strptime(e.data_inicio_atividade, '%Y%m%d')::DATE END AS data_abertura,
         true AS aproximado
  FROM estabelecimentos e LEFT JOIN empresas em ON em.cnpj_basico = e.cnpj_basico LEFT JOIN simples s ON s.cnpj_basico = e.cnpj_basico WHERE e.referencia = (SELECT max(referencia) FROM estabelecimentos) AND e.uf = 'SP' AND e.situacao_cadastral = '02')
WHERE data_abertura >= DATE '2026-07-10' - INTERVAL 180 DAY
ORDER BY data_abertura DESC, cnpj_numerico, razao_social NULLS LAST
