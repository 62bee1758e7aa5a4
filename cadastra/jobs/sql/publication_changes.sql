-- Establishments added, removed or altered since the previous publication, by their sets of distinct values.
WITH refs AS (SELECT DISTINCT referencia FROM estabelecimentos ORDER BY referencia DESC LIMIT 2),
r AS (SELECT cnpj_basico || cnpj_ordem || cnpj_dv AS id, referencia = (SELECT max(referencia) FROM refs) AS atual,
             coalesce(COLUMNS(* EXCLUDE (referencia, arquivo)), '')
      FROM estabelecimentos WHERE referencia IN (FROM refs) AND (SELECT count(*) FROM refs) = 2),
w AS (SELECT id, atual, list_sort(list(DISTINCT r)) AS linhas FROM (SELECT id, atual, struct_pack(cnpj_basico := cnpj_basico, cnpj_ordem := cnpj_ordem, cnpj_dv := cnpj_dv, matriz_filial := matriz_filial, nome_fantasia := nome_fantasia, situacao_cadastral := situacao_cadastral, data_situacao_cadastral := data_situacao_cadastral, motivo_situacao_cadastral := motivo_situacao_cadastral, nome_cidade_exterior := nome_cidade_exterior, pais := pais, data_inicio_atividade := data_inicio_atividade, cnae_principal := cnae_principal, cnae_secundaria := cnae_secundaria, tipo_logradouro := tipo_logradouro, logradouro := logradouro, numero := numero, complemento := complemento, bairro := bairro, cep := cep, uf := uf, municipio := municipio, ddd1 := ddd1, telefone1 := telefone1, ddd2 := ddd2, telefone2 := telefone2, ddd_fax := ddd_fax, fax := fax, email := email, situacao_especial := situacao_especial, data_situacao_especial := data_situacao_especial) AS r FROM r) GROUP BY ALL),
d AS (SELECT coalesce(a.id, b.id) AS id, CASE WHEN b.id IS NULL THEN 'nova' WHEN a.id IS NULL THEN 'removida' ELSE 'alterada' END AS mudanca
      FROM (FROM w WHERE atual) a FULL JOIN (FROM w WHERE NOT atual) b ON a.id = b.id
      WHERE a.linhas IS DISTINCT FROM b.linhas),
v AS (UNPIVOT (SELECT * FROM r WHERE id IN (SELECT id FROM d WHERE mudanca = 'alterada')) ON COLUMNS(* EXCLUDE (id, atual)) INTO NAME campo VALUE valor),
c AS (SELECT DISTINCT id, campo FROM (SELECT id, campo, valor FROM v GROUP BY ALL HAVING count(DISTINCT atual) = 1))
SELECT d.id AS cnpj_numerico, d.mudanca, coalesce(list_sort(list(c.campo) FILTER (WHERE c.campo IS NOT NULL)), []) AS campos
FROM d LEFT JOIN c ON c.id = d.id GROUP BY d.id, d.mudanca
