-- Articles per outlet and publication month.
SELECT media_outlet AS outlet, date_trunc('month', published_at)::DATE AS month, count(*) AS n_articles
FROM stored_articles WHERE published_at IS NOT NULL GROUP BY 1, 2
