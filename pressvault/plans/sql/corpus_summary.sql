-- One line: articles, time span, undated articles, distinct outlets.
SELECT count(*) AS n_articles, min(published_at) AS first_published,
       max(published_at) AS last_published,
       count(*) FILTER (WHERE published_at IS NULL) AS n_undated,
       count(DISTINCT media_outlet) AS n_outlets
FROM stored_articles
