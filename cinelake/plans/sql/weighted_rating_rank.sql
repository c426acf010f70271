-- The 250 best titles by vote-weighted rating.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY id
            ORDER BY load_date DESC, landed_at DESC, nomeartista ASC NULLS FIRST, personagem ASC NULLS FIRST,
                titulopincipal NULLS FIRST, titulooriginal NULLS FIRST, anolancamento NULLS FIRST, tempominutos NULLS FIRST, genero NULLS FIRST, notamedia NULLS FIRST,
                numerovotos NULLS FIRST, generoartista NULLS FIRST, anonascimento NULLS FIRST, anofalecimento NULLS FIRST, profissao NULLS FIRST, titulosmaisconhecidos NULLS FIRST) AS rn
        FROM film_credits) WHERE rn = 1
),
facts AS (
    SELECT id, titulopincipal, genero,
        CASE WHEN regexp_full_match(notamedia, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(notamedia AS DOUBLE) END AS rating,
        CASE WHEN regexp_full_match(numerovotos, '-?[0-9]+') THEN TRY_CAST(numerovotos AS BIGINT) END AS votes,
        CASE WHEN regexp_full_match(anolancamento, '-?[0-9]+') THEN TRY_CAST(anolancamento AS INTEGER) END AS year,
        CASE WHEN regexp_full_match(tempominutos, '-?[0-9]+') THEN TRY_CAST(tempominutos AS INTEGER) END AS runtime
    FROM cur
),
tg AS (
    SELECT DISTINCT f.*, lower(trim(g.piece)) AS genre
    FROM facts f, unnest(string_split(coalesce(f.genero, ''), ',')) AS g(piece)
    WHERE trim(g.piece) <> '' AND trim(g.piece) <> chr(92) || 'N'
),
cand AS (SELECT * FROM facts WHERE rating IS NOT NULL AND votes IS NOT NULL),
c AS (SELECT avg(rating) AS c FROM cand),
scored AS (
    SELECT id, rating, votes,
           votes / (votes + 1000.0) * rating + 1000.0 / (votes + 1000.0) * c.c AS wr
    FROM cand, c)
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY wr DESC, votes DESC, id ASC)::INTEGER AS rank, id, rating, votes, wr FROM scored)
WHERE rank <= 250
