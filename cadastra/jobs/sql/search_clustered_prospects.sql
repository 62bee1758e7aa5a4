-- Active SP rows of micro companies opened since 2020 whose activity's folded description contains 'COMERCIO'.
SELECT * FROM (
  SELECT e.cnpj_basico || e.cnpj_ordem || e.cnpj_dv AS cnpj_numerico, e.cnae_principal, em.porte_empresa,
         CASE WHEN regexp_full_match(e.data_inicio_atividade, '[0-9]{8}') THEN try_strptime(e.data_inicio_atividade, '%Y%m%d')::DATE END AS data_abertura
  FROM estabelecimentos e LEFT JOIN empresas em ON em.cnpj_basico = e.cnpj_basico LEFT JOIN simples s ON s.cnpj_basico = e.cnpj_basico
  WHERE e.referencia = (SELECT max(referencia) FROM estabelecimentos) AND e.uf = 'SP' AND e.situacao_cadastral = '02' AND em.porte_empresa = '01'
    AND e.cnae_principal IN (SELECT codigo FROM cnaes WHERE contains(upper(translate(coalesce(trim(coalesce(descricao,'')),''), 'ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝàáâãäåçèéêëìíîïñòóôõöùúûüýÿ', 'AAAAAACEEEEIIIINOOOOOUUUUYaaaaaaceeeeiiiinooooouuuuyy')), 'COMERCIO')))
WHERE data_abertura >= DATE '2020-01-01'
