-- Company columns of the current rows, one row per matching company row.
SELECT e.cnpj_basico || e.cnpj_ordem || e.cnpj_dv AS cnpj_numerico,
       CASE WHEN em.cnpj_basico IS NOT NULL THEN coalesce(em.razao_social, '') END AS razao_social,
       CASE WHEN em.cnpj_basico IS NOT NULL THEN coalesce(em.porte_empresa, '') END AS porte_empresa,
       CASE em.porte_empresa WHEN '00' THEN 'Nao informado' WHEN '01' THEN 'Micro empresa'
            WHEN '03' THEN 'Pequeno porte' WHEN '05' THEN 'Demais' ELSE '' END AS porte_desc,
       CASE WHEN em.cnpj_basico IS NOT NULL THEN coalesce(em.natureza_juridica, '') END AS natureza_juridica,
       TRY_CAST(trim(replace(em.capital_social, ',', '.')) AS DOUBLE) AS capital_social
FROM estabelecimentos e LEFT JOIN empresas em ON em.cnpj_basico = e.cnpj_basico
WHERE e.referencia = (SELECT max(referencia) FROM estabelecimentos)
