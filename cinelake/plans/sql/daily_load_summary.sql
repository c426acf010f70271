-- Lines, titles, repeated lines and new titles per source and landing.
WITH s AS (
    SELECT 'film_credits' AS source, load_date, count(*) AS lines, count(DISTINCT id) AS titles
    FROM film_credits GROUP BY load_date
    UNION ALL
    SELECT 'series_credits', load_date, count(*), count(DISTINCT id) FROM series_credits GROUP BY load_date),
d AS (
    SELECT 'film_credits' AS source, load_date, count(*) AS n FROM (SELECT DISTINCT * FROM film_credits) GROUP BY load_date
    UNION ALL
    SELECT 'series_credits', load_date, count(*) FROM (SELECT DISTINCT * FROM series_credits) GROUP BY load_date),
f AS (
    SELECT 'film_credits' AS source, load_date, count(*) AS n FROM (SELECT id, min(load_date) AS load_date FROM film_credits GROUP BY id) GROUP BY load_date
    UNION ALL
    SELECT 'series_credits', load_date, count(*) FROM (SELECT id, min(load_date) AS load_date FROM series_credits GROUP BY id) GROUP BY load_date)
SELECT s.source, s.load_date, s.lines, s.titles, s.lines - d.n AS repeated_lines, coalesce(f.n, 0) AS new_titles
FROM s JOIN d USING (source, load_date) LEFT JOIN f USING (source, load_date)
