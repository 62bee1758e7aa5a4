-- Municipality and activity labels of the current rows.
SELECT e.cnpj_basico || e.cnpj_ordem || e.cnpj_dv AS cnpj_numerico, e.municipio AS municipio_codigo, mu.descricao AS municipio,
       upper(translate(coalesce(mu.descricao,''), 'ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝàáâãäåçèéêëìíîïñòóôõöùúûüýÿ', 'AAAAAACEEEEIIIINOOOOOUUUUYaaaaaaceeeeiiiinooooouuuuyy')) AS municipio_norm, cn.descricao AS cnae_descricao
FROM estabelecimentos e
LEFT JOIN municipios mu ON mu.codigo = e.municipio
LEFT JOIN cnaes cn ON cn.codigo = e.cnae_principal
WHERE e.referencia = (SELECT max(referencia) FROM estabelecimentos)
