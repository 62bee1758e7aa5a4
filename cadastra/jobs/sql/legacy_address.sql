-- 'street, number - complement' over the non-empty trimmed parts of current rows.
WITH p AS (SELECT cnpj_basico || cnpj_ordem || cnpj_dv AS cnpj_numerico,
                  trim(coalesce(tipo_logradouro,'')) AS k, trim(coalesce(logradouro,'')) AS s,
                  trim(coalesce(numero,'')) AS n, trim(coalesce(complemento,'')) AS c
           FROM estabelecimentos WHERE referencia = (SELECT max(referencia) FROM estabelecimentos)),
r AS (SELECT *, concat_ws(' ', nullif(k,''), nullif(s,'')) AS rua FROM p),
q AS (SELECT *, CASE WHEN n = '' THEN rua WHEN rua = '' THEN n ELSE rua || ', ' || n END AS rn FROM r)
SELECT cnpj_numerico, CASE WHEN c = '' THEN rn WHEN rn = '' THEN c ELSE rn || ' - ' || c END AS endereco FROM q
