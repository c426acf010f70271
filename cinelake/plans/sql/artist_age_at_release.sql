-- Performers' ages at release per decade and artist gender.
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
perf AS (
    SELECT DISTINCT id, nomeartista, generoartista, anonascimento FROM film_credits
    WHERE nomeartista IS NOT NULL AND generoartista IS NOT NULL),
aged AS (
    SELECT f.year, p.generoartista,
           f.year - CASE WHEN regexp_full_match(p.anonascimento, '-?[0-9]+') THEN TRY_CAST(p.anonascimento AS INTEGER) END AS age
    FROM perf p JOIN facts f USING (id))
SELECT (year - year % 10)::INTEGER AS decade, generoartista, count(*) AS credits, avg(age) AS avg_age,
       min(age)::INTEGER AS min_age, max(age)::INTEGER AS max_age
FROM aged WHERE age IS NOT NULL AND age >= 0
GROUP BY 1, 2
