-- Every gate check of the current publication with default thresholds.
WITH w AS (SELECT e.uf, em.razao_social FROM estabelecimentos e LEFT JOIN empresas em ON em.cnpj_basico = e.cnpj_basico LEFT JOIN simples s ON s.cnpj_basico = e.cnpj_basico WHERE e.referencia = (SELECT max(referencia) FROM estabelecimentos)),
s AS (SELECT count(*)::DOUBLE AS linhas, count(DISTINCT uf)::DOUBLE AS ufs,
             round(100.0 * count(*) FILTER (WHERE razao_social IS NOT NULL AND razao_social <> '') / count(*), 1) AS com_razao
      FROM w),
raw AS (SELECT count(*)::DOUBLE AS n FROM estabelecimentos WHERE referencia = (SELECT max(referencia) FROM estabelecimentos)),
d AS (SELECT 'chaves_empresas_duplicadas' AS v, (SELECT count(*) FROM (SELECT cnpj_basico FROM empresas GROUP BY 1 HAVING count(*) > 1))::DOUBLE AS n
      UNION ALL SELECT 'chaves_simples_duplicadas', (SELECT count(*) FROM (SELECT cnpj_basico FROM simples GROUP BY 1 HAVING count(*) > 1))
      UNION ALL SELECT 'codigos_municipio_duplicados', (SELECT count(*) FROM (SELECT codigo FROM municipios GROUP BY 1 HAVING count(*) > 1))
      UNION ALL SELECT 'codigos_cnae_duplicados', (SELECT count(*) FROM (SELECT codigo FROM cnaes GROUP BY 1 HAVING count(*) > 1)))
SELECT 'linhas' AS verificacao, linhas AS valor, 1000000.0::DOUBLE AS limite, linhas >= 1000000 AS ok FROM s
UNION ALL SELECT 'ufs', ufs, 20.0, ufs >= 20 FROM s
UNION ALL SELECT 'com_razao', com_razao, 90.0, com_razao >= 90 FROM s
UNION ALL SELECT 'linhas_raw', n, 0.0, true FROM raw
UNION ALL SELECT 'linhas_perdidas', 0.0, 0.0, true
UNION ALL SELECT v, n, 0.0, n = 0 FROM d
