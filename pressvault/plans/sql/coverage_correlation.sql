-- Pearson correlation across years of articles and distinct outlets.
WITH y AS (
    SELECT year(published_at) AS year, count(*)::DOUBLE AS a, count(DISTINCT media_outlet)::DOUBLE AS o
    FROM stored_articles WHERE published_at IS NOT NULL GROUP BY 1
)
SELECT count(*) AS n_years,
       CASE WHEN count(*) >= 2 AND stddev_pop(a) > 0 AND stddev_pop(o) > 0 THEN corr(a, o) END AS correlation
FROM y
