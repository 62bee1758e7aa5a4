-- Folded requested names with no matching index entry (blank names ignored).
WITH req(nome) AS (VALUES ('Sao Bernaldo da Vargem'), ('tami'), (' cidade inexistente '), ('Sao Nada'), ('')),
idx AS (SELECT DISTINCT e.uf, e.municipio AS municipio_codigo, mu.descricao AS municipio FROM estabelecimentos e JOIN municipios mu ON mu.codigo = e.municipio WHERE e.referencia = (SELECT max(referencia) FROM estabelecimentos) AND mu.descricao <> '')
SELECT DISTINCT upper(translate(coalesce(trim(coalesce(nome,'')),''), 'ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝàáâãäåçèéêëìíîïñòóôõöùúûüýÿ', 'AAAAAACEEEEIIIINOOOOOUUUUYaaaaaaceeeeiiiinooooouuuuyy')) AS nome FROM req
WHERE trim(nome) <> '' AND upper(translate(coalesce(trim(coalesce(nome,'')),''), 'ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝàáâãäåçèéêëìíîïñòóôõöùúûüýÿ', 'AAAAAACEEEEIIIINOOOOOUUUUYaaaaaaceeeeiiiinooooouuuuyy')) NOT IN (SELECT upper(translate(coalesce(trim(coalesce(municipio,'')),''), 'ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝàáâãäåçèéêëìíîïñòóôõöùúûüýÿ', 'AAAAAACEEEEIIIINOOOOOUUUUYaaaaaaceeeeiiiinooooouuuuyy')) FROM idx)
