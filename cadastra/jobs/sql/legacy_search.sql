-- Active current ids in SP in the city 'Sao Bernaldo da Vargem', with the smallest company name and Sim/Nao flags.
WITH ids AS (SELECT DISTINCT cnpj_basico, cnpj_basico || cnpj_ordem || cnpj_dv AS n FROM estabelecimentos
             WHERE referencia = (SELECT max(referencia) FROM estabelecimentos) AND uf = 'SP' AND situacao_cadastral = '02'
               AND municipio IN (SELECT codigo FROM municipios WHERE upper(translate(coalesce(trim(coalesce(descricao,'')),''), 'ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝàáâãäåçèéêëìíîïñòóôõöùúûüýÿ', 'AAAAAACEEEEIIIINOOOOOUUUUYaaaaaaceeeeiiiinooooouuuuyy')) = 'SAO BERNALDO DA VARGEM')),
fl AS (SELECT cnpj_basico, bool_or(coalesce(upper(trim(opcao_simples)) = 'S', false)) AS s,
              bool_or(coalesce(upper(trim(opcao_mei)) = 'S', false)) AS m FROM simples GROUP BY 1),
nm AS (SELECT cnpj_basico, min(razao_social) AS r FROM empresas GROUP BY 1)
SELECT CASE WHEN regexp_full_match(n, '[0-9]{14}')
            THEN substr(n,1,2) || '.' || substr(n,3,3) || '.' || substr(n,6,3) || '/' || substr(n,9,4) || '-' || substr(n,13,2)
            ELSE n END AS cnpj,
       coalesce(nm.r, '') AS razao_social,
       CASE WHEN coalesce(fl.s, false) THEN 'Sim' ELSE 'Nao' END AS simples,
       CASE WHEN coalesce(fl.m, false) THEN 'Sim' ELSE 'Nao' END AS mei
FROM ids LEFT JOIN fl USING (cnpj_basico) LEFT JOIN nm USING (cnpj_basico)
