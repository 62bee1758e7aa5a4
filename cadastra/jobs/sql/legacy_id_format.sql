-- Distinct joined ids over all rows, punctuated only when exactly 14 ASCII digits.
SELECT n AS cnpj_numerico,
       CASE WHEN regexp_full_match(n, '[0-9]{14}')
            THEN substr(n,1,2) || '.' || substr(n,3,3) || '.' || substr(n,6,3) || '/' || substr(n,9,4) || '-' || substr(n,13,2)
            ELSE n END AS cnpj
FROM (SELECT DISTINCT coalesce(cnpj_basico,'') || coalesce(cnpj_ordem,'') || coalesce(cnpj_dv,'') AS n FROM estabelecimentos)
