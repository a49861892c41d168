-- Articles and distinct outlets per publication year.
SELECT year(published_at)::INTEGER AS year, count(*) AS n_articles,
       count(DISTINCT media_outlet) AS n_outlets
FROM stored_articles WHERE published_at IS NOT NULL
GROUP BY 1
