-- Loose root archives win; else the newest YYYY-MM folder holding a registry archive.
WITH f AS (SELECT CASE WHEN strpos(caminho, '/') > 0 THEN regexp_extract(caminho, '^(.*)/[^/]*$', 1) ELSE '' END AS pasta,
                  lower(regexp_extract(caminho, '([^/]*)$', 1)) AS nome
           FROM publicacoes WHERE NOT eh_pasta),
a AS (SELECT pasta FROM f WHERE regexp_matches(nome, '^(estabelecimentos|empresas|simples|municipios|cnaes)') AND nome LIKE '%.zip'),
g AS (SELECT CASE WHEN pasta = '' THEN NULL ELSE pasta END AS referencia,
             CASE WHEN pasta = '' THEN '' ELSE pasta || '/' END AS pasta, count(*) AS arquivos
      FROM a WHERE pasta = '' OR regexp_full_match(pasta, '[0-9]{4}-(0[1-9]|1[0-2])') GROUP BY 1, 2)
SELECT referencia, pasta, arquivos FROM g ORDER BY referencia IS NOT NULL, referencia DESC LIMIT 1
