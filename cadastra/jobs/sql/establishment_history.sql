-- Unbroken runs of publications that hold the same row.
WITH p AS (SELECT referencia, row_number() OVER (ORDER BY referencia) AS n FROM (SELECT DISTINCT referencia FROM estabelecimentos)),
t AS (SELECT DISTINCT referencia, coalesce(COLUMNS(* EXCLUDE (referencia, arquivo)), '') FROM estabelecimentos),
u AS (SELECT *, concat_ws(chr(31), *COLUMNS(* EXCLUDE (referencia))) AS conteudo FROM t),
c AS (SELECT u.*, n - row_number() OVER (PARTITION BY conteudo ORDER BY n) AS run FROM u JOIN p USING (referencia))
SELECT cnpj_basico || cnpj_ordem || cnpj_dv AS cnpj_numerico, min(referencia) AS desde,
       nullif(max(referencia), (SELECT max(referencia) FROM p)) AS ate, uf, municipio, situacao_cadastral
FROM c GROUP BY conteudo, run, cnpj_basico, cnpj_ordem, cnpj_dv, uf, municipio, situacao_cadastral
