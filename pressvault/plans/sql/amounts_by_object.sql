-- Totals of mentioned quantities per lower-cased, trimmed object; the total is
-- a compensated sum, so it equals the exact total rounded once.
SELECT lower(trim(a.object)) AS object_key, count(*) AS n_mentions,
       count(DISTINCT gkg_record_id) AS n_articles, fsum(a.amount) AS total_amount,
       max(a.amount) AS max_amount
FROM (SELECT gkg_record_id, unnest(mentioned_amounts) AS a FROM stored_articles)
WHERE a.amount IS NOT NULL AND a.object IS NOT NULL
GROUP BY 1
