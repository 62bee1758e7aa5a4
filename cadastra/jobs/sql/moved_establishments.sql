-- Ids in both publications whose (uf, municipio) pair sets differ; smallest pair of each side.
WITH p AS (SELECT DISTINCT cnpj_basico || cnpj_ordem || cnpj_dv AS id, uf, municipio FROM estabelecimentos WHERE referencia = (SELECT max(referencia) FROM estabelecimentos WHERE referencia < (SELECT max(referencia) FROM estabelecimentos))),
c AS (SELECT DISTINCT cnpj_basico || cnpj_ordem || cnpj_dv AS id, uf, municipio FROM estabelecimentos WHERE referencia = (SELECT max(referencia) FROM estabelecimentos)),
both_ids AS (SELECT id FROM p INTERSECT SELECT id FROM c),
diff AS (SELECT id FROM ((SELECT * FROM p EXCEPT SELECT * FROM c) UNION ALL (SELECT * FROM c EXCEPT SELECT * FROM p)) WHERE id IN (SELECT id FROM both_ids)),
pa AS (SELECT id, min(struct_pack(uf := uf, municipio := municipio)) AS m FROM p GROUP BY 1),
ca AS (SELECT id, min(struct_pack(uf := uf, municipio := municipio)) AS m FROM c GROUP BY 1)
SELECT d.id AS cnpj_numerico, pa.m.uf AS uf_antes, pa.m.municipio AS municipio_antes, ca.m.uf AS uf_depois, ca.m.municipio AS municipio_depois
FROM (SELECT DISTINCT id FROM diff) d JOIN pa USING (id) JOIN ca USING (id)
