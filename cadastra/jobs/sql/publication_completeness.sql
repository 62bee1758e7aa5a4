-- Per month folder with registry archives: kinds present and missing; installable when establishments are present.
WITH f AS (SELECT regexp_extract(caminho, '^(.*)/[^/]*$', 1) AS pasta, lower(regexp_extract(caminho, '([^/]*)$', 1)) AS nome
           FROM publicacoes WHERE NOT eh_pasta),
a AS (SELECT pasta, regexp_extract(nome, '^(estabelecimentos|empresas|simples|municipios|cnaes)', 1) AS prefixo FROM f
      WHERE regexp_full_match(pasta, '[0-9]{4}-(0[1-9]|1[0-2])')
        AND regexp_matches(nome, '^(estabelecimentos|empresas|simples|municipios|cnaes)') AND nome LIKE '%.zip'),
g AS (SELECT pasta AS referencia, count(*) AS arquivos, list_sort(list_distinct(list(prefixo))) AS presentes FROM a GROUP BY 1)
SELECT referencia, arquivos, presentes,
       list_filter(['estabelecimentos', 'empresas', 'simples', 'municipios', 'cnaes'], lambda x: NOT list_contains(presentes, x)) AS faltando,
       list_contains(presentes, 'estabelecimentos') AS instalavel
FROM g
