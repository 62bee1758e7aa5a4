-- One file for the SP export (below the row limit): its row count and first id in export order.
WITH r AS (SELECT e.cnpj_basico || e.cnpj_ordem || e.cnpj_dv AS id,
                  em.razao_social AS nome
           FROM estabelecimentos e LEFT JOIN empresas em ON em.cnpj_basico = e.cnpj_basico LEFT JOIN simples s ON s.cnpj_basico = e.cnpj_basico WHERE e.referencia = (SELECT max(referencia) FROM estabelecimentos) AND e.uf = 'SP')
SELECT 1::INTEGER AS arquivo_ordem, count(*) AS linhas,
       (SELECT id FROM r ORDER BY nome ASC NULLS LAST, id LIMIT 1) AS primeiro
FROM r
