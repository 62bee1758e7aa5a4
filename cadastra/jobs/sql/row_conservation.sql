-- Raw rows vs rows reaching the left-joined enriched table, per state.
WITH raw AS (SELECT * FROM estabelecimentos WHERE referencia = (SELECT max(referencia) FROM estabelecimentos)),
ne AS (SELECT cnpj_basico, count(*) n FROM empresas GROUP BY 1),
ns AS (SELECT cnpj_basico, count(*) n FROM simples GROUP BY 1),
exp AS (SELECT r.uf, count(*) AS brutas, sum(greatest(coalesce(ne.n,1),1) * greatest(coalesce(ns.n,1),1))::BIGINT AS esperadas
        FROM raw r LEFT JOIN ne USING (cnpj_basico) LEFT JOIN ns USING (cnpj_basico) GROUP BY 1),
got AS (SELECT e.uf, count(*) AS enriquecidas FROM raw e LEFT JOIN empresas em ON em.cnpj_basico = e.cnpj_basico
        LEFT JOIN simples s ON s.cnpj_basico = e.cnpj_basico GROUP BY 1)
SELECT exp.uf, brutas, enriquecidas, esperadas, esperadas - enriquecidas AS perdidas FROM exp JOIN got USING (uf)
