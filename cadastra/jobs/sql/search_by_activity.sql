-- Active SP rows per activity whose folded description contains 'COMERCIO'.
SELECT e.cnae_principal, count(*) AS linhas FROM estabelecimentos e LEFT JOIN empresas em ON em.cnpj_basico = e.cnpj_basico LEFT JOIN simples s ON s.cnpj_basico = e.cnpj_basico
WHERE e.referencia = (SELECT max(referencia) FROM estabelecimentos) AND e.uf = 'SP' AND e.situacao_cadastral = '02'
  AND e.cnae_principal IN (SELECT codigo FROM cnaes WHERE contains(upper(translate(coalesce(trim(coalesce(descricao,'')),''), 'ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝàáâãäåçèéêëìíîïñòóôõöùúûüýÿ', 'AAAAAACEEEEIIIINOOOOOUUUUYaaaaaaceeeeiiiinooooouuuuyy')), 'COMERCIO'))
GROUP BY 1
