-- Enriched rows per state of the newest publication (company and tax rows multiply).
SELECT e.uf, count(*) AS linhas FROM estabelecimentos e LEFT JOIN empresas em ON em.cnpj_basico = e.cnpj_basico LEFT JOIN simples s ON s.cnpj_basico = e.cnpj_basico WHERE e.referencia = (SELECT max(referencia) FROM estabelecimentos) GROUP BY e.uf
