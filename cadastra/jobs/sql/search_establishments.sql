-- First page (300) of active rows in SP in the city 'Sao Bernaldo da Vargem', by company name then id.
SELECT row_number() OVER (ORDER BY razao_social ASC NULLS LAST, cnpj_numerico) AS posicao, *
FROM (SELECT e.cnpj_basico || e.cnpj_ordem || e.cnpj_dv AS cnpj_numerico, CASE WHEN em.cnpj_basico IS NULL THEN NULL ELSE coalesce(em.razao_social,'') END AS razao_social,
             e.uf, e.municipio AS municipio_codigo
      FROM estabelecimentos e LEFT JOIN empresas em ON em.cnpj_basico = e.cnpj_basico LEFT JOIN simples s ON s.cnpj_basico = e.cnpj_basico
      WHERE e.referencia = (SELECT max(referencia) FROM estabelecimentos) AND e.uf = 'SP' AND e.situacao_cadastral = '02'
        AND e.municipio IN (SELECT codigo FROM municipios WHERE upper(translate(coalesce(trim(coalesce(descricao,'')),''), 'ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝàáâãäåçèéêëìíîïñòóôõöùúûüýÿ', 'AAAAAACEEEEIIIINOOOOOUUUUYaaaaaaceeeeiiiinooooouuuuyy')) = 'SAO BERNALDO DA VARGEM'))
ORDER BY posicao LIMIT 300
