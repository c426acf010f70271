-- Latency of the service's attempts per enrichment run and status, with exact percentiles.
WITH attempts AS (
    SELECT DISTINCT request_id, run_date, status, date_diff('microsecond', requested_at, logged_at) / 1e6 AS seconds
    FROM lookup_replies
)
SELECT run_date, status, count(*) AS attempts, avg(seconds) AS avg_seconds,
       quantile_disc(seconds, 0.5) AS p50_seconds, quantile_disc(seconds, 0.9) AS p90_seconds,
       quantile_disc(seconds, 0.99) AS p99_seconds
FROM attempts GROUP BY run_date, status
