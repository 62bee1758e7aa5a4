-- Index entries matching the requested names, first matching name in list order.
WITH req(pos, nome) AS (VALUES (0, 'Sao Bernaldo da Vargem'), (1, 'tami'), (2, 'Marido'), (3, 'Cidade Inexistente')),
idx AS (SELECT DISTINCT e.uf, e.municipio AS municipio_codigo, mu.descricao AS municipio FROM estabelecimentos e JOIN municipios mu ON mu.codigo = e.municipio WHERE e.referencia = (SELECT max(referencia) FROM estabelecimentos) AND mu.descricao <> '')
SELECT idx.uf, idx.municipio_codigo, idx.municipio, arg_min(req.nome, req.pos) AS nome_pedido
FROM idx JOIN req ON upper(translate(coalesce(trim(coalesce(idx.municipio,'')),''), 'ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝàáâãäåçèéêëìíîïñòóôõöùúûüýÿ', 'AAAAAACEEEEIIIINOOOOOUUUUYaaaaaaceeeeiiiinooooouuuuyy')) = upper(translate(coalesce(trim(coalesce(req.nome,'')),''), 'ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝàáâãäåçèéêëìíîïñòóôõöùúûüýÿ', 'AAAAAACEEEEIIIINOOOOOUUUUYaaaaaaceeeeiiiinooooouuuuyy'))
GROUP BY 1, 2, 3
