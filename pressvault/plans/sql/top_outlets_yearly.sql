-- Top 5 outlets per year by articles, dense ranks, ties included.
SELECT * FROM (
    SELECT year, outlet, n_articles,
           dense_rank() OVER (PARTITION BY year ORDER BY n_articles DESC)::INTEGER AS rank
    FROM (SELECT year(published_at)::INTEGER AS year, media_outlet AS outlet, count(*) AS n_articles
          FROM stored_articles WHERE published_at IS NOT NULL AND media_outlet IS NOT NULL
          GROUP BY 1, 2))
WHERE rank <= 5
