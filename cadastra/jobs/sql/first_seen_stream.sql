-- Ids first appearing after the oldest publication, with the smallest state there.
WITH r AS (SELECT cnpj_basico || cnpj_ordem || cnpj_dv AS id, referencia, uf FROM estabelecimentos),
first AS (SELECT id, min(referencia) AS referencia FROM r GROUP BY id)
SELECT f.id AS cnpj_numerico, f.referencia, min(r.uf) AS uf
FROM first f JOIN r ON r.id = f.id AND r.referencia = f.referencia
WHERE f.referencia > (SELECT min(referencia) FROM estabelecimentos)
GROUP BY 1, 2
