-- Titles and their mean rating per genre and release decade, over the current credit lines.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY id
            ORDER BY load_date DESC, landed_at DESC, nomeartista ASC NULLS FIRST, personagem ASC NULLS FIRST,
                titulopincipal NULLS FIRST, titulooriginal NULLS FIRST, anolancamento NULLS FIRST, tempominutos NULLS FIRST, genero NULLS FIRST, notamedia NULLS FIRST,
                numerovotos NULLS FIRST, generoartista NULLS FIRST, anonascimento NULLS FIRST, anofalecimento NULLS FIRST, profissao NULLS FIRST, titulosmaisconhecidos NULLS FIRST) AS rn
        FROM film_credits) WHERE rn = 1
),
genres AS (
    SELECT DISTINCT id, anolancamento::INTEGER AS year, lower(trim(g.piece)) AS genre,
        CASE WHEN regexp_full_match(notamedia, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(notamedia AS DOUBLE) END AS rating
    FROM (SELECT * FROM cur WHERE regexp_full_match(anolancamento, '-?[0-9]+')), unnest(string_split(coalesce(genero, ''), ',')) AS g(piece)
    WHERE trim(g.piece) <> '' AND trim(g.piece) <> chr(92) || 'N'
)
SELECT genre, (year - year % 10)::INTEGER AS decade, count(*) AS titles, avg(rating) AS avg_rating
FROM genres GROUP BY ALL
