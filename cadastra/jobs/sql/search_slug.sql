-- Slug per distinct (municipality name, uf, neighbourhood) of current rows.
SELECT DISTINCT mu.descricao AS municipio, e.uf, coalesce(e.bairro,'') AS bairro,
       lower(regexp_replace(regexp_replace(mu.descricao || ' ' || e.uf || ' ' || coalesce(e.bairro,''), '[^a-zA-Z0-9]+', '_', 'g'), '^_+|_+$', '', 'g')) AS id_busca
FROM estabelecimentos e JOIN municipios mu ON mu.codigo = e.municipio WHERE e.referencia = (SELECT max(referencia) FROM estabelecimentos)
