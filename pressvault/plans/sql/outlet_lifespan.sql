-- First and last publication, articles and active months per outlet.
SELECT media_outlet AS outlet, min(published_at) AS first_published,
       max(published_at) AS last_published, count(*) AS n_articles,
       count(DISTINCT date_trunc('month', published_at)) AS n_months
FROM stored_articles WHERE media_outlet IS NOT NULL GROUP BY 1
