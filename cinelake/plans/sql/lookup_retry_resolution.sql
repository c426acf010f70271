-- One lookup outcome per enrichment run and title key.
WITH a AS (SELECT DISTINCT ON (request_id) * FROM lookup_replies),
r AS (
    SELECT *, row_number() OVER (PARTITION BY run_date, imdb_id ORDER BY attempt DESC, requested_at DESC) AS rn,
           status = 200 AND body IS NOT NULL AND json_valid(body) AND ltrim(body) LIKE '{%' AS ok
    FROM a)
SELECT run_date, imdb_id, count(*) AS attempts, max(CASE WHEN rn = 1 THEN status END) AS final_status,
       bool_or(ok) AS found, count(*) > 1 AS retried
FROM r GROUP BY run_date, imdb_id
