-- Per root: tax rows counting as yes/no under the tolerant reading upper(trim(x)) = 'S'.
SELECT cnpj_basico,
       count(*) FILTER (WHERE coalesce(upper(trim(opcao_simples)) = 'S', false)) AS simples_sim,
       count(*) FILTER (WHERE NOT coalesce(upper(trim(opcao_simples)) = 'S', false)) AS simples_nao,
       count(*) FILTER (WHERE coalesce(upper(trim(opcao_mei)) = 'S', false)) AS mei_sim,
       count(*) FILTER (WHERE NOT coalesce(upper(trim(opcao_mei)) = 'S', false)) AS mei_nao
FROM simples GROUP BY cnpj_basico
