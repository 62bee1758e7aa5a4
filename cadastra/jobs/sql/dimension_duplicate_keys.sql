-- Join keys occurring more than once, with the number of distinct whole rows.
SELECT 'empresas' AS tabela, cnpj_basico AS chave, count(*) AS linhas, count(DISTINCT empresas) AS distintas
FROM empresas GROUP BY cnpj_basico HAVING count(*) > 1
UNION ALL
SELECT 'simples', cnpj_basico, count(*), count(DISTINCT simples) FROM simples GROUP BY cnpj_basico HAVING count(*) > 1
UNION ALL
SELECT 'municipios', codigo, count(*), count(DISTINCT municipios) FROM municipios GROUP BY codigo HAVING count(*) > 1
UNION ALL
SELECT 'cnaes', codigo, count(*), count(DISTINCT cnaes) FROM cnaes GROUP BY codigo HAVING count(*) > 1
