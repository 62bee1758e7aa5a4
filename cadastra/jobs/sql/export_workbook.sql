-- Cells of the workbook export of the active SP rows, by company name.
SELECT substr(id, 1, 2) || '.' || substr(id, 3, 3) || '.' || substr(id, 6, 3) || '/' || substr(id, 9, 4) || '-' || substr(id, 13, 2) AS cnpj,
       coalesce(razao_social, '') AS razao_social, replace(coalesce(nome_fantasia, ''), chr(0), '') AS nome_fantasia, coalesce(m.descricao, '') AS municipio,
       coalesce(cep, '') AS cep, CASE WHEN opcao_simples = 'S' THEN 'Sim' ELSE 'Nao' END AS optante_simples,
       CASE WHEN length(data_inicio_atividade) = 8 THEN coalesce(strftime(try_strptime(data_inicio_atividade, '%Y%m%d'), '%d/%m/%Y'), '') ELSE '' END AS data_abertura,
       TRY_CAST(trim(replace(capital_social, ',', '.')) AS DOUBLE) AS capital_social
FROM (SELECT *, cnpj_basico || cnpj_ordem || cnpj_dv AS id FROM estabelecimentos WHERE referencia = (SELECT max(referencia) FROM estabelecimentos)) e
LEFT JOIN empresas em ON em.cnpj_basico = e.cnpj_basico LEFT JOIN simples s ON s.cnpj_basico = e.cnpj_basico LEFT JOIN municipios m ON m.codigo = e.municipio
WHERE uf = 'SP' AND situacao_cadastral = '02'
