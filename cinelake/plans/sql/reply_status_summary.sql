-- Attempts, keys and unusable bodies per enrichment run and HTTP status.
WITH a AS (SELECT DISTINCT ON (request_id) * FROM lookup_replies)
SELECT run_date, status, count(*) AS attempts, count(DISTINCT imdb_id) AS keys,
       count(*) FILTER (WHERE body IS NULL OR NOT (json_valid(body) AND ltrim(body) LIKE '{%')) AS bad_bodies
FROM a GROUP BY run_date, status
