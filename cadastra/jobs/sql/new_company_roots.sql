-- Roots of current establishments that occur in no previous row, with counts and company name.
WITH c AS (SELECT * FROM estabelecimentos WHERE referencia = (SELECT max(referencia) FROM estabelecimentos)
           AND cnpj_basico NOT IN (SELECT cnpj_basico FROM estabelecimentos WHERE referencia = (SELECT max(referencia) FROM estabelecimentos WHERE referencia < (SELECT max(referencia) FROM estabelecimentos))))
SELECT c.cnpj_basico,
       (SELECT min(razao_social) FROM empresas em WHERE em.cnpj_basico = c.cnpj_basico AND razao_social <> '') AS razao_social,
       count(DISTINCT c.cnpj_basico || c.cnpj_ordem || c.cnpj_dv) AS estabelecimentos, count(DISTINCT c.uf) AS ufs
FROM c GROUP BY c.cnpj_basico
