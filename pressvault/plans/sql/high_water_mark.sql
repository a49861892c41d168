-- Date of the newest article.
SELECT max(published_at)::DATE AS last_day FROM stored_articles
