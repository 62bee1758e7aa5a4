-- Up to 8 index entries per folded non-blank term whose folded name contains it.
WITH terms(t) AS (VALUES ('sao'), ('serra d'''), ('vargem'), ('zzz'), (' ')),
ft AS (SELECT DISTINCT upper(translate(coalesce(trim(coalesce(t,'')),''), 'ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝàáâãäåçèéêëìíîïñòóôõöùúûüýÿ', 'AAAAAACEEEEIIIINOOOOOUUUUYaaaaaaceeeeiiiinooooouuuuyy')) AS termo FROM terms WHERE trim(t) <> ''),
idx AS (SELECT DISTINCT municipio, uf FROM (SELECT DISTINCT e.uf, e.municipio AS municipio_codigo, mu.descricao AS municipio FROM estabelecimentos e JOIN municipios mu ON mu.codigo = e.municipio WHERE e.referencia = (SELECT max(referencia) FROM estabelecimentos) AND mu.descricao <> '')),
hits AS (SELECT ft.termo, idx.municipio, idx.uf,
                row_number() OVER (PARTITION BY ft.termo ORDER BY idx.municipio, idx.uf) AS ordem
         FROM ft JOIN idx ON contains(upper(translate(coalesce(trim(coalesce(idx.municipio,'')),''), 'ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝàáâãäåçèéêëìíîïñòóôõöùúûüýÿ', 'AAAAAACEEEEIIIINOOOOOUUUUYaaaaaaceeeeiiiinooooouuuuyy')), ft.termo))
SELECT termo, municipio, uf, ordem::INTEGER AS ordem FROM hits WHERE ordem <= 8
