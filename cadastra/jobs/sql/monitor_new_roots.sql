-- Roots of active SP rows in municipality 7107 not yet seen by the saved search.
WITH seen AS (SELECT substr(translate(chave, './-', ''), 1, 8) AS r FROM vistos WHERE id_busca = 's_o_bernaldo_da_vargem_sp_jardim_0_4711')
SELECT DISTINCT 's_o_bernaldo_da_vargem_sp_jardim_0_4711' AS id_busca, cnpj_basico, current_date AS detectado_em
FROM estabelecimentos WHERE referencia = (SELECT max(referencia) FROM estabelecimentos) AND uf = 'SP' AND municipio = '7107' AND situacao_cadastral = '02'
  AND (SELECT count(*) FROM seen) > 0 AND cnpj_basico NOT IN (SELECT r FROM seen)
