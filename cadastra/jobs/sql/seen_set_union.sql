-- Old seen keys as roots united with the roots of active SP rows for the saved search.
SELECT id_busca, substr(regexp_replace(chave, '[^0-9]', '', 'g'), 1, 8) AS chave FROM vistos
UNION
SELECT 's_o_bernaldo_da_vargem_sp_jardim_0_4711', cnpj_basico FROM estabelecimentos
WHERE referencia = (SELECT max(referencia) FROM estabelecimentos) AND uf = 'SP' AND situacao_cadastral = '02'
