-- Month folders holding registry archives, with archive count and bytes.
WITH f AS (SELECT regexp_extract(caminho, '^(.*)/[^/]*$', 1) AS pasta, lower(regexp_extract(caminho, '([^/]*)$', 1)) AS nome, tamanho
           FROM publicacoes WHERE NOT eh_pasta)
SELECT pasta AS referencia, count(*) AS arquivos, sum(tamanho)::BIGINT AS bytes FROM f
WHERE regexp_full_match(pasta, '[0-9]{4}-(0[1-9]|1[0-2])')
  AND regexp_matches(nome, '^(estabelecimentos|empresas|simples|municipios|cnaes)') AND nome LIKE '%.zip'
GROUP BY 1
