-- Distinct artist names per profession.
SELECT profession, count(DISTINCT nomeartista) AS artists FROM (
    SELECT nomeartista, lower(trim(p.piece)) AS profession
    FROM film_credits, unnest(string_split(coalesce(profissao, ''), ',')) AS p(piece)
    WHERE nomeartista IS NOT NULL AND trim(p.piece) <> '' AND trim(p.piece) <> chr(92) || 'N')
GROUP BY profession
