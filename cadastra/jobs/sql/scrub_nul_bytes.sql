-- Rows with U+0000 in a free-text field, with every U+0000 removed.
SELECT cnpj_basico || cnpj_ordem || cnpj_dv AS cnpj_numerico, referencia,
       replace(nome_fantasia, chr(0), '') AS nome_fantasia, replace(logradouro, chr(0), '') AS logradouro,
       replace(complemento, chr(0), '') AS complemento, replace(bairro, chr(0), '') AS bairro,
       replace(email, chr(0), '') AS email
FROM estabelecimentos
WHERE coalesce(contains(nome_fantasia, chr(0)), false) OR coalesce(contains(logradouro, chr(0)), false)
   OR coalesce(contains(complemento, chr(0)), false) OR coalesce(contains(bairro, chr(0)), false)
   OR coalesce(contains(email, chr(0)), false)
