-- yyyyMMdd text parsed to dates; anything but 8 digits of a real date is NULL.
SELECT e.cnpj_basico || e.cnpj_ordem || e.cnpj_dv AS cnpj_numerico,
       CASE WHEN regexp_full_match(data_inicio_atividade, '[0-9]{8}') THEN try_strptime(data_inicio_atividade, '%Y%m%d')::DATE END AS data_abertura,
       CASE WHEN regexp_full_match(data_situacao_cadastral, '[0-9]{8}') THEN try_strptime(data_situacao_cadastral, '%Y%m%d')::DATE END AS data_situacao
FROM estabelecimentos e WHERE referencia = (SELECT max(referencia) FROM estabelecimentos)
