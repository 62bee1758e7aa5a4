-- Rows per archive with their share of the table and publication.
WITH c AS (SELECT 'estabelecimentos' AS tabela, referencia, arquivo, count(*) AS linhas FROM estabelecimentos GROUP BY 2, 3
           UNION ALL SELECT 'empresas', NULL, arquivo, count(*) FROM empresas GROUP BY 3)
SELECT *, linhas / sum(linhas) OVER (PARTITION BY tabela, referencia) AS participacao FROM c
