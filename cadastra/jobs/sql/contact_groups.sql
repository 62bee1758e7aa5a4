-- Active companies connected by contacts that at most 20 of them share.
WITH RECURSIVE e AS (
  SELECT * FROM estabelecimentos WHERE referencia = (SELECT max(referencia) FROM estabelecimentos) AND situacao_cadastral = '02'),
c AS (
  SELECT DISTINCT cnpj_basico, contato FROM (
    SELECT cnpj_basico, 'e' || nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS contato FROM e
    UNION ALL SELECT cnpj_basico, regexp_replace(coalesce(ddd1, '') || telefone1, '[^0-9]', '', 'g') FROM e WHERE regexp_matches(telefone1, '[0-9]')
    UNION ALL SELECT cnpj_basico, regexp_replace(coalesce(ddd2, '') || telefone2, '[^0-9]', '', 'g') FROM e WHERE regexp_matches(telefone2, '[0-9]'))
  WHERE contato IS NOT NULL),
l AS (
  SELECT DISTINCT a.cnpj_basico AS a, b.cnpj_basico AS b FROM c a JOIN c b USING (contato)
  WHERE contato IN (SELECT contato FROM c GROUP BY contato HAVING count(*) <= 20)),
r AS (SELECT DISTINCT cnpj_basico AS a, cnpj_basico AS b FROM e UNION SELECT r.a, l.b FROM r JOIN l ON l.a = r.b)
SELECT a AS cnpj_basico, min(b) AS grupo, count(*) AS empresas FROM r GROUP BY a
