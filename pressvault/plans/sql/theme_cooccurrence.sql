-- Theme pairs held by at least 20 articles, with lift.
WITH th AS (SELECT DISTINCT gkg_record_id, unnest(theme_codes) AS t FROM stored_articles),
n AS (SELECT t, count(*) AS c FROM th GROUP BY t)
SELECT a.t AS theme_a, b.t AS theme_b, count(*) AS n_both, any_value(na.c) AS n_a, any_value(nb.c) AS n_b,
       count(*) * (SELECT count(*) FROM stored_articles)::DOUBLE / (any_value(na.c) * any_value(nb.c)) AS lift
FROM th a JOIN th b ON a.gkg_record_id = b.gkg_record_id AND a.t < b.t
JOIN n na ON na.t = a.t JOIN n nb ON nb.t = b.t
GROUP BY 1, 2 HAVING count(*) >= 20
