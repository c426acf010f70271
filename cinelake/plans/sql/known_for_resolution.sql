-- Best-known title references resolved to movie or series titles.
WITH refs AS (
    SELECT DISTINCT nomeartista, trim(r.piece) AS ref
    FROM film_credits, unnest(string_split(coalesce(titulosmaisconhecidos, ''), ',')) AS r(piece)
    WHERE nomeartista IS NOT NULL AND trim(r.piece) <> '' AND trim(r.piece) <> chr(92) || 'N'),
movies AS (SELECT DISTINCT id FROM film_credits),
series AS (SELECT DISTINCT id FROM series_credits)
SELECT r.nomeartista, r.ref,
       CASE WHEN m.id IS NOT NULL THEN 'movie' WHEN s.id IS NOT NULL THEN 'series' END AS kind
FROM refs r LEFT JOIN movies m ON m.id = r.ref LEFT JOIN series s ON s.id = r.ref
