-- Articles whose quotations match '%water%río%'.
SELECT gkg_record_id, published_at, media_outlet, mentioned_quotes
FROM stored_articles WHERE mentioned_quotes LIKE '%water%río%'
