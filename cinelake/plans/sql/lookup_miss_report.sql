-- Title keys the service never returned a document for.
WITH a AS (SELECT DISTINCT ON (request_id) * FROM lookup_replies),
r AS (
    SELECT *, row_number() OVER (PARTITION BY imdb_id ORDER BY requested_at DESC, request_id DESC) AS rn,
           status = 200 AND body IS NOT NULL AND json_valid(body) AND ltrim(body) LIKE '{%' AS ok
    FROM a),
k AS (
    SELECT imdb_id, count(DISTINCT run_date) AS runs, max(CASE WHEN rn = 1 THEN status END) AS last_status
    FROM r GROUP BY imdb_id HAVING NOT bool_or(ok))
SELECT k.imdb_id, k.runs, k.last_status, k.imdb_id IN (SELECT id FROM film_credits) AS in_credits FROM k
