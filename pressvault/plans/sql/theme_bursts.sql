-- Months in which 5 articles or more carry a theme and its share is at least 3 times that
-- of the twelve months before together.
WITH dated AS (
    SELECT date_trunc('month', published_at)::DATE AS month, list_distinct(theme_codes) AS codes
    FROM stored_articles WHERE published_at IS NOT NULL),
totals AS (SELECT month, count(*) AS n FROM dated GROUP BY month),
counts AS (SELECT code, month, count(*) AS n FROM (SELECT month, unnest(codes) AS code FROM dated) GROUP BY ALL),
compared AS (
    SELECT c.code, c.month, c.n, t.n AS n_all,
           (SELECT coalesce(sum(p.n), 0) FROM counts p
            WHERE p.code = c.code AND p.month < c.month AND p.month >= c.month - INTERVAL 12 MONTH) AS before,
           (SELECT coalesce(sum(p.n), 0) FROM totals p
            WHERE p.month < c.month AND p.month >= c.month - INTERVAL 12 MONTH) AS all_before
    FROM counts c JOIN totals t USING (month)
    WHERE c.n >= 5 AND c.month >= (SELECT min(month) FROM totals) + INTERVAL 12 MONTH)
SELECT code AS theme_code, month, n AS n_articles, n / n_all AS share, before / all_before AS baseline,
       CASE WHEN before > 0 THEN (n / n_all) / (before / all_before) END AS ratio
FROM compared WHERE all_before > 0 AND n * all_before >= 3 * before * n_all
