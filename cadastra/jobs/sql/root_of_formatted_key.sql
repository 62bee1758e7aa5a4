-- Seen-set keys normalised to 8-character roots.
SELECT DISTINCT id_busca, chave, substr(regexp_replace(chave, '[^0-9]', '', 'g'), 1, 8) AS raiz FROM vistos
