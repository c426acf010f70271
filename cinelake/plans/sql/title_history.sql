-- Every state of a title with the dates from and to which it held, over lines without an empty field.
WITH complete AS (
    SELECT * FROM film_credits
    WHERE id IS NOT NULL AND titulopincipal IS NOT NULL AND titulooriginal IS NOT NULL AND anolancamento IS NOT NULL
      AND tempominutos IS NOT NULL AND genero IS NOT NULL AND notamedia IS NOT NULL AND numerovotos IS NOT NULL
      AND generoartista IS NOT NULL AND personagem IS NOT NULL AND nomeartista IS NOT NULL AND anonascimento IS NOT NULL
      AND anofalecimento IS NOT NULL AND profissao IS NOT NULL AND titulosmaisconhecidos IS NOT NULL
),
per_date AS (
    SELECT * FROM complete
    QUALIFY row_number() OVER (
        PARTITION BY id, load_date
        ORDER BY landed_at DESC, nomeartista, personagem, titulopincipal, titulooriginal, anolancamento, tempominutos, genero,
            notamedia, numerovotos, generoartista, anonascimento, anofalecimento, profissao, titulosmaisconhecidos) = 1
),
changes AS (
    SELECT * FROM per_date
    QUALIFY (titulopincipal, anolancamento, genero, notamedia, numerovotos) IS DISTINCT FROM
        lag((titulopincipal, anolancamento, genero, notamedia, numerovotos)) OVER (PARTITION BY id ORDER BY load_date)
)
SELECT id AS "idImdb", titulopincipal AS "tituloPrincipal", anolancamento AS "anoLancamento", genero,
    notamedia AS "notaMedia", numerovotos AS "numeroVotos", load_date AS valid_from,
    lead(load_date) OVER (PARTITION BY id ORDER BY load_date) AS valid_to
FROM changes
