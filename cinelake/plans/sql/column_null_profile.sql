-- Empty fields, null markers and blank text per CSV column.
    SELECT 'id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS nulls,
           count(*) FILTER (WHERE id = chr(92) || 'N') AS bsn, count(*) FILTER (WHERE id = 'NA') AS na,
           count(*) FILTER (WHERE regexp_replace(id, '\s', '', 'g') = '') AS blank
    FROM film_credits
    UNION ALL
    SELECT 'titulopincipal' AS column_name, count(*) AS rows, count(*) FILTER (WHERE titulopincipal IS NULL) AS nulls,
           count(*) FILTER (WHERE titulopincipal = chr(92) || 'N') AS bsn, count(*) FILTER (WHERE titulopincipal = 'NA') AS na,
           count(*) FILTER (WHERE regexp_replace(titulopincipal, '\s', '', 'g') = '') AS blank
    FROM film_credits
    UNION ALL
    SELECT 'titulooriginal' AS column_name, count(*) AS rows, count(*) FILTER (WHERE titulooriginal IS NULL) AS nulls,
           count(*) FILTER (WHERE titulooriginal = chr(92) || 'N') AS bsn, count(*) FILTER (WHERE titulooriginal = 'NA') AS na,
           count(*) FILTER (WHERE regexp_replace(titulooriginal, '\s', '', 'g') = '') AS blank
    FROM film_credits
    UNION ALL
    SELECT 'anolancamento' AS column_name, count(*) AS rows, count(*) FILTER (WHERE anolancamento IS NULL) AS nulls,
           count(*) FILTER (WHERE anolancamento = chr(92) || 'N') AS bsn, count(*) FILTER (WHERE anolancamento = 'NA') AS na,
           count(*) FILTER (WHERE regexp_replace(anolancamento, '\s', '', 'g') = '') AS blank
    FROM film_credits
    UNION ALL
    SELECT 'tempominutos' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tempominutos IS NULL) AS nulls,
           count(*) FILTER (WHERE tempominutos = chr(92) || 'N') AS bsn, count(*) FILTER (WHERE tempominutos = 'NA') AS na,
           count(*) FILTER (WHERE regexp_replace(tempominutos, '\s', '', 'g') = '') AS blank
    FROM film_credits
    UNION ALL
    SELECT 'genero' AS column_name, count(*) AS rows, count(*) FILTER (WHERE genero IS NULL) AS nulls,
           count(*) FILTER (WHERE genero = chr(92) || 'N') AS bsn, count(*) FILTER (WHERE genero = 'NA') AS na,
           count(*) FILTER (WHERE regexp_replace(genero, '\s', '', 'g') = '') AS blank
    FROM film_credits
    UNION ALL
    SELECT 'notamedia' AS column_name, count(*) AS rows, count(*) FILTER (WHERE notamedia IS NULL) AS nulls,
           count(*) FILTER (WHERE notamedia = chr(92) || 'N') AS bsn, count(*) FILTER (WHERE notamedia = 'NA') AS na,
           count(*) FILTER (WHERE regexp_replace(notamedia, '\s', '', 'g') = '') AS blank
    FROM film_credits
    UNION ALL
    SELECT 'numerovotos' AS column_name, count(*) AS rows, count(*) FILTER (WHERE numerovotos IS NULL) AS nulls,
           count(*) FILTER (WHERE numerovotos = chr(92) || 'N') AS bsn, count(*) FILTER (WHERE numerovotos = 'NA') AS na,
           count(*) FILTER (WHERE regexp_replace(numerovotos, '\s', '', 'g') = '') AS blank
    FROM film_credits
    UNION ALL
    SELECT 'generoartista' AS column_name, count(*) AS rows, count(*) FILTER (WHERE generoartista IS NULL) AS nulls,
           count(*) FILTER (WHERE generoartista = chr(92) || 'N') AS bsn, count(*) FILTER (WHERE generoartista = 'NA') AS na,
           count(*) FILTER (WHERE regexp_replace(generoartista, '\s', '', 'g') = '') AS blank
    FROM film_credits
    UNION ALL
    SELECT 'personagem' AS column_name, count(*) AS rows, count(*) FILTER (WHERE personagem IS NULL) AS nulls,
           count(*) FILTER (WHERE personagem = chr(92) || 'N') AS bsn, count(*) FILTER (WHERE personagem = 'NA') AS na,
           count(*) FILTER (WHERE regexp_replace(personagem, '\s', '', 'g') = '') AS blank
    FROM film_credits
    UNION ALL
    SELECT 'nomeartista' AS column_name, count(*) AS rows, count(*) FILTER (WHERE nomeartista IS NULL) AS nulls,
           count(*) FILTER (WHERE nomeartista = chr(92) || 'N') AS bsn, count(*) FILTER (WHERE nomeartista = 'NA') AS na,
           count(*) FILTER (WHERE regexp_replace(nomeartista, '\s', '', 'g') = '') AS blank
    FROM film_credits
    UNION ALL
    SELECT 'anonascimento' AS column_name, count(*) AS rows, count(*) FILTER (WHERE anonascimento IS NULL) AS nulls,
           count(*) FILTER (WHERE anonascimento = chr(92) || 'N') AS bsn, count(*) FILTER (WHERE anonascimento = 'NA') AS na,
           count(*) FILTER (WHERE regexp_replace(anonascimento, '\s', '', 'g') = '') AS blank
    FROM film_credits
    UNION ALL
    SELECT 'anofalecimento' AS column_name, count(*) AS rows, count(*) FILTER (WHERE anofalecimento IS NULL) AS nulls,
           count(*) FILTER (WHERE anofalecimento = chr(92) || 'N') AS bsn, count(*) FILTER (WHERE anofalecimento = 'NA') AS na,
           count(*) FILTER (WHERE regexp_replace(anofalecimento, '\s', '', 'g') = '') AS blank
    FROM film_credits
    UNION ALL
    SELECT 'profissao' AS column_name, count(*) AS rows, count(*) FILTER (WHERE profissao IS NULL) AS nulls,
           count(*) FILTER (WHERE profissao = chr(92) || 'N') AS bsn, count(*) FILTER (WHERE profissao = 'NA') AS na,
           count(*) FILTER (WHERE regexp_replace(profissao, '\s', '', 'g') = '') AS blank
    FROM film_credits
    UNION ALL
    SELECT 'titulosmaisconhecidos' AS column_name, count(*) AS rows, count(*) FILTER (WHERE titulosmaisconhecidos IS NULL) AS nulls,
           count(*) FILTER (WHERE titulosmaisconhecidos = chr(92) || 'N') AS bsn, count(*) FILTER (WHERE titulosmaisconhecidos = 'NA') AS na,
           count(*) FILTER (WHERE regexp_replace(titulosmaisconhecidos, '\s', '', 'g') = '') AS blank
    FROM film_credits
