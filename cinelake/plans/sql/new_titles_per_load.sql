-- Titles first seen, latest here and landed again per movie landing.
WITH td AS (SELECT DISTINCT id, load_date FROM film_credits),
span AS (SELECT id, min(load_date) AS f, max(load_date) AS l FROM film_credits GROUP BY id)
SELECT load_date, count(*) AS titles,
       count(*) FILTER (WHERE load_date = f) AS first_seen,
       count(*) FILTER (WHERE load_date = l) AS latest_here,
       count(*) - count(*) FILTER (WHERE load_date = f) AS relanded
FROM td JOIN span USING (id) GROUP BY load_date
