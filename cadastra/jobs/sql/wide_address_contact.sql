-- Address and contact columns of the current rows ('ß' upper-cases to 'SS').
SELECT e.cnpj_basico || e.cnpj_ordem || e.cnpj_dv AS cnpj_numerico,
       trim(coalesce(tipo_logradouro,'') || ' ' || coalesce(logradouro,'')) AS logradouro,
       upper(replace(translate(coalesce(bairro,''), 'ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝàáâãäåçèéêëìíîïñòóôõöùúûüýÿ', 'AAAAAACEEEEIIIINOOOOOUUUUYaaaaaaceeeeiiiinooooouuuuyy'), 'ß', 'SS')) AS bairro_norm,
       CASE WHEN coalesce(telefone1,'') <> '' THEN '(' || coalesce(ddd1,'') || ') ' || telefone1 ELSE '' END AS telefone_fmt,
       (coalesce(telefone1,'') <> '' OR coalesce(telefone2,'') <> '') AS tem_telefone,
       coalesce(email,'') <> '' AS tem_email
FROM estabelecimentos e WHERE referencia = (SELECT max(referencia) FROM estabelecimentos)
