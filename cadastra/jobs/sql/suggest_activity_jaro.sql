-- Best 8 descriptions by the highest Jaro-Winkler similarity of any word to 'COMERCOI' or 'VIDORS'.
WITH d AS (SELECT DISTINCT descricao FROM cnaes),
w AS (SELECT descricao, unnest(string_split(upper(translate(coalesce(descricao,''), 'ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝàáâãäåçèéêëìíîïñòóôõöùúûüýÿ', 'AAAAAACEEEEIIIINOOOOOUUUUYaaaaaaceeeeiiiinooooouuuuyy')), ' ')) AS palavra FROM d),
q(t) AS (VALUES ('COMERCOI'), ('VIDORS')),
s AS (SELECT descricao, max(jaro_winkler_similarity(q.t, w.palavra)) AS score FROM w, q GROUP BY 1
      HAVING max(jaro_winkler_similarity(q.t, w.palavra)) >= 0.75)
SELECT descricao, round(score, 6) AS score, row_number() OVER (ORDER BY score DESC, descricao)::INTEGER AS ordem
FROM s ORDER BY score DESC, descricao LIMIT 8
