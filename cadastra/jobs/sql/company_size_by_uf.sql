-- Enriched current rows per (uf, size label) with Simples/MEI counts and capital sum.
SELECT e.uf, CASE em.porte_empresa WHEN '00' THEN 'Nao informado' WHEN '01' THEN 'Micro empresa'
            WHEN '03' THEN 'Pequeno porte' WHEN '05' THEN 'Demais' ELSE '' END AS porte_desc,
       count(*) AS linhas, count(*) FILTER (WHERE s.opcao_simples = 'S') AS simples,
       count(*) FILTER (WHERE s.opcao_mei = 'S') AS mei,
       coalesce(sum(TRY_CAST(trim(replace(em.capital_social, ',', '.')) AS DOUBLE)), 0) AS capital_total
FROM estabelecimentos e LEFT JOIN empresas em ON em.cnpj_basico = e.cnpj_basico LEFT JOIN simples s ON s.cnpj_basico = e.cnpj_basico WHERE e.referencia = (SELECT max(referencia) FROM estabelecimentos) GROUP BY 1, 2
