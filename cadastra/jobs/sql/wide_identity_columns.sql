-- Identity and status columns of the current publication's rows.
SELECT coalesce(cnpj_basico,'') || coalesce(cnpj_ordem,'') || coalesce(cnpj_dv,'') AS cnpj_numerico,
       substr(coalesce(cnpj_basico,''),1,2) || '.' || substr(coalesce(cnpj_basico,''),3,3) || '.' ||
       substr(coalesce(cnpj_basico,''),6,3) || '/' || coalesce(cnpj_ordem,'') || '-' || coalesce(cnpj_dv,'') AS cnpj,
       CASE coalesce(matriz_filial,'') WHEN '1' THEN 'Matriz' WHEN '2' THEN 'Filial' ELSE '' END AS matriz_filial_desc,
       coalesce(situacao_cadastral,'') AS situacao_cadastral,
       CASE coalesce(situacao_cadastral,'') WHEN '01' THEN 'Nula' WHEN '02' THEN 'Ativa' WHEN '03' THEN 'Suspensa'
            WHEN '04' THEN 'Inapta' WHEN '08' THEN 'Baixada' ELSE coalesce(situacao_cadastral,'') END AS situacao_desc
FROM estabelecimentos WHERE referencia = (SELECT max(referencia) FROM estabelecimentos)
