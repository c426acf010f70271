-- The credit-line dimension: one row per title from its current complete line.
WITH complete AS (
    SELECT * FROM film_credits
    WHERE id IS NOT NULL AND titulopincipal IS NOT NULL AND titulooriginal IS NOT NULL AND anolancamento IS NOT NULL
      AND tempominutos IS NOT NULL AND genero IS NOT NULL AND notamedia IS NOT NULL AND numerovotos IS NOT NULL
      AND generoartista IS NOT NULL AND personagem IS NOT NULL AND nomeartista IS NOT NULL
      AND anonascimento IS NOT NULL AND anofalecimento IS NOT NULL AND profissao IS NOT NULL
      AND titulosmaisconhecidos IS NOT NULL)
SELECT id AS idImdb, anolancamento AS anoLancamento, genero, titulopincipal AS tituloPrincipal FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY load_date DESC, landed_at DESC, nomeartista, personagem,
        titulopincipal, titulooriginal, anolancamento, tempominutos, genero, notamedia,
        numerovotos, generoartista, anonascimento, anofalecimento, profissao, titulosmaisconhecidos) AS rn
    FROM complete) WHERE rn = 1
