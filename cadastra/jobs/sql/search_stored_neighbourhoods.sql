-- Enriched current rows of state SP, active only, with 'jardim' anywhere in the neighbourhood ('ß' upper-cases to 'SS').
SELECT e.cnpj_basico || e.cnpj_ordem || e.cnpj_dv AS cnpj_numerico, coalesce(e.bairro, '') AS bairro, e.municipio AS municipio_codigo
FROM estabelecimentos e LEFT JOIN empresas em ON em.cnpj_basico = e.cnpj_basico LEFT JOIN simples s ON s.cnpj_basico = e.cnpj_basico
WHERE e.referencia = (SELECT max(referencia) FROM estabelecimentos) AND e.uf = 'SP' AND e.situacao_cadastral = '02'
  AND contains(upper(replace(translate(coalesce(e.bairro,''), 'ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝàáâãäåçèéêëìíîïñòóôõöùúûüýÿ', 'AAAAAACEEEEIIIINOOOOOUUUUYaaaaaaceeeeiiiinooooouuuuyy'), 'ß', 'SS')), 'JARDIM')
