-- Per year: outlets active, new and seen for the last time.
WITH a AS (
    SELECT DISTINCT media_outlet AS outlet, year(published_at)::INTEGER AS year
    FROM stored_articles WHERE media_outlet IS NOT NULL AND published_at IS NOT NULL
), s AS (SELECT outlet, min(year) AS f, max(year) AS l FROM a GROUP BY outlet),
years AS (SELECT year FROM a UNION SELECT f FROM s UNION SELECT l FROM s)
SELECT y.year,
       (SELECT count(*) FROM a WHERE a.year = y.year) AS n_active,
       (SELECT count(*) FROM s WHERE s.f = y.year) AS n_new,
       (SELECT count(*) FROM s WHERE s.l = y.year) AS n_last
FROM years y
