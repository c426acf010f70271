-- Start and end year, whether it still runs and years run, per series.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY id
            ORDER BY load_date DESC, landed_at DESC, nomeartista ASC NULLS FIRST, personagem ASC NULLS FIRST,
                titulopincipal NULLS FIRST, titulooriginal NULLS FIRST, anolancamento NULLS FIRST, tempominutos NULLS FIRST, genero NULLS FIRST, notamedia NULLS FIRST,
                numerovotos NULLS FIRST, generoartista NULLS FIRST, anonascimento NULLS FIRST, anofalecimento NULLS FIRST, profissao NULLS FIRST, titulosmaisconhecidos NULLS FIRST, anotermino NULLS FIRST) AS rn
        FROM series_credits) WHERE rn = 1),
p AS (
    SELECT id, titulopincipal, anotermino,
        CASE WHEN regexp_full_match(anolancamento, '-?[0-9]+') THEN TRY_CAST(anolancamento AS INTEGER) END AS start_year,
        CASE WHEN regexp_full_match(anotermino, '-?[0-9]+') THEN TRY_CAST(anotermino AS INTEGER) END AS end_year
    FROM cur)
SELECT id, titulopincipal, start_year, end_year, coalesce(anotermino = chr(92) || 'N', false) AS ongoing,
       (end_year - start_year + 1)::INTEGER AS years
FROM p
