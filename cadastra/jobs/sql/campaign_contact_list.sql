-- Every e-mail address and phone number of active establishments once, with the companies sharing it.
WITH e AS (SELECT cnpj_basico, cnpj_basico || cnpj_ordem || cnpj_dv AS id, * EXCLUDE (cnpj_basico)
           FROM estabelecimentos WHERE referencia = (SELECT max(referencia) FROM estabelecimentos) AND situacao_cadastral = '02'),
c AS (SELECT 'email' AS tipo, lower(regexp_replace(coalesce(email, ''), '^\s+|\s+$', '', 'g')) AS contato, cnpj_basico, id FROM e
      UNION ALL SELECT 'telefone', regexp_replace(coalesce(ddd1, '') || telefone1, '[^0-9]', '', 'g'), cnpj_basico, id FROM e WHERE regexp_matches(telefone1, '[0-9]')
      UNION ALL SELECT 'telefone', regexp_replace(coalesce(ddd2, '') || telefone2, '[^0-9]', '', 'g'), cnpj_basico, id FROM e WHERE regexp_matches(telefone2, '[0-9]')),
g AS (SELECT tipo, contato, count(DISTINCT cnpj_basico) AS empresas, count(DISTINCT id) AS estabelecimentos, min(id) AS cnpj_numerico,
             arg_min(cnpj_basico, id) AS raiz
      FROM c WHERE contato <> '' GROUP BY ALL)
SELECT tipo, contato, empresas, estabelecimentos, cnpj_numerico,
       (SELECT min(razao_social) FROM empresas m WHERE m.cnpj_basico = g.raiz AND razao_social <> '') AS razao_social
FROM g
