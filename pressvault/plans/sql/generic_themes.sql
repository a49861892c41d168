-- Theme codes carried by at least a quarter of all articles.
SELECT * FROM (
    SELECT t AS theme_code, count(*) AS n_articles,
           count(*) / (SELECT count(*) FROM stored_articles)::DOUBLE AS share
    FROM (SELECT DISTINCT gkg_record_id, unnest(theme_codes) AS t FROM stored_articles)
    GROUP BY t)
WHERE share >= 0.25
