-- Current rows of the states ' ac', 'rr ', 'Sp', 'XX' after trim and upper-casing.
SELECT uf, count(*) AS linhas, count(DISTINCT cnpj_basico) AS raizes FROM estabelecimentos
WHERE referencia = (SELECT max(referencia) FROM estabelecimentos) AND uf IN ('AC', 'RR', 'SP', 'XX') GROUP BY 1
