-- Items and late items per source and load date (credit lines and service attempts).
WITH a AS (SELECT DISTINCT ON (request_id) * FROM lookup_replies)
SELECT 'film_credits' AS source, load_date, count(*) AS total,
       count(*) FILTER (WHERE landed_at >= CAST(load_date + 1 AS TIMESTAMP)) AS late
FROM film_credits GROUP BY load_date
UNION ALL
SELECT 'series_credits', load_date, count(*), count(*) FILTER (WHERE landed_at >= CAST(load_date + 1 AS TIMESTAMP))
FROM series_credits GROUP BY load_date
UNION ALL
SELECT 'envelope_files', CAST(strptime(regexp_extract(file_path, '(?:^|/)([0-9]{4}/[0-9]{2}/[0-9]{2})(?:/|$)', 1), '%Y/%m/%d') AS DATE),
       count(*), count(*) FILTER (WHERE modified_at >= CAST(CAST(strptime(regexp_extract(file_path, '(?:^|/)([0-9]{4}/[0-9]{2}/[0-9]{2})(?:/|$)', 1), '%Y/%m/%d') AS DATE) + 1 AS TIMESTAMP))
FROM envelope_files GROUP BY 2
UNION ALL
SELECT 'lookup_replies', run_date, count(*), count(*) FILTER (WHERE logged_at > requested_at + INTERVAL 1 HOUR)
FROM a GROUP BY run_date
