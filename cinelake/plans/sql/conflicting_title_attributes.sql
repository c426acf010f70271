-- Titles whose lines in one landing disagree on title-level fields.
WITH g AS (
    SELECT id, load_date, count(*) AS lines,
        count(DISTINCT coalesce(titulopincipal, chr(0))) > 1 AS c1,
        count(DISTINCT coalesce(titulooriginal, chr(0))) > 1 AS c2,
        count(DISTINCT coalesce(anolancamento, chr(0))) > 1 AS c3,
        count(DISTINCT coalesce(tempominutos, chr(0))) > 1 AS c4,
        count(DISTINCT coalesce(genero, chr(0))) > 1 AS c5,
        count(DISTINCT coalesce(notamedia, chr(0))) > 1 AS c6,
        count(DISTINCT coalesce(numerovotos, chr(0))) > 1 AS c7
    FROM film_credits GROUP BY id, load_date)
SELECT id, load_date,
    list_filter([CASE WHEN c1 THEN 'titulopincipal' END, CASE WHEN c2 THEN 'titulooriginal' END,
                 CASE WHEN c3 THEN 'anolancamento' END, CASE WHEN c4 THEN 'tempominutos' END,
                 CASE WHEN c5 THEN 'genero' END, CASE WHEN c6 THEN 'notamedia' END,
                 CASE WHEN c7 THEN 'numerovotos' END], lambda x: x IS NOT NULL) AS fields,
    lines
FROM g WHERE c1 OR c2 OR c3 OR c4 OR c5 OR c6 OR c7
