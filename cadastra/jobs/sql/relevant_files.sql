-- Files whose name after the last '/' starts with a registry prefix, any case.
SELECT caminho, CASE WHEN strpos(caminho, '/') > 0 THEN regexp_extract(caminho, '^(.*)/[^/]*$', 1) ELSE '' END AS pasta,
       CASE WHEN lower(regexp_extract(caminho, '([^/]*)$', 1)) LIKE 'estabelecimentos%' THEN 'estabelecimentos'
            WHEN lower(regexp_extract(caminho, '([^/]*)$', 1)) LIKE 'empresas%' THEN 'empresas'
            WHEN lower(regexp_extract(caminho, '([^/]*)$', 1)) LIKE 'simples%' THEN 'simples'
            WHEN lower(regexp_extract(caminho, '([^/]*)$', 1)) LIKE 'municipios%' THEN 'municipios'
            WHEN lower(regexp_extract(caminho, '([^/]*)$', 1)) LIKE 'cnaes%' THEN 'cnaes' END AS prefixo,
       tamanho
FROM publicacoes
WHERE NOT eh_pasta AND regexp_matches(lower(regexp_extract(caminho, '([^/]*)$', 1)), '^(estabelecimentos|empresas|simples|municipios|cnaes)')
