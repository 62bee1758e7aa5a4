-- Active current rows per municipality with phone, e-mail or both.
SELECT e.uf, e.municipio, mu.descricao AS municipio_nome, count(*) AS ativas,
       count(*) FILTER (WHERE coalesce(telefone1,'') <> '' OR coalesce(telefone2,'') <> '') AS com_telefone,
       count(*) FILTER (WHERE coalesce(email,'') <> '') AS com_email,
       count(*) FILTER (WHERE (coalesce(telefone1,'') <> '' OR coalesce(telefone2,'') <> '') AND coalesce(email,'') <> '') AS com_ambos
FROM estabelecimentos e LEFT JOIN municipios mu ON mu.codigo = e.municipio
WHERE e.referencia = (SELECT max(referencia) FROM estabelecimentos) AND e.situacao_cadastral = '02' GROUP BY 1, 2, 3
