-- Tax flags of the current rows, one row per matching tax row.
SELECT e.cnpj_basico || e.cnpj_ordem || e.cnpj_dv AS cnpj_numerico, coalesce(s.opcao_simples = 'S', false) AS optante_simples,
       coalesce(s.opcao_mei = 'S', false) AS optante_mei
FROM estabelecimentos e LEFT JOIN simples s ON s.cnpj_basico = e.cnpj_basico
WHERE e.referencia = (SELECT max(referencia) FROM estabelecimentos)
