-- Monthly theme shares over months with articles; change against the previous
-- calendar month (NULL when it has no articles); avg3 over the month and the two
-- calendar months before it, counting only months that have articles.
WITH dated AS (
    SELECT date_trunc('month', published_at)::DATE AS month, theme_codes
    FROM stored_articles WHERE published_at IS NOT NULL),
totals AS (SELECT month, count(*) AS n FROM dated GROUP BY month),
counts AS (
    SELECT theme_code, month, count(*) AS c
    FROM (SELECT month, unnest(list_distinct(theme_codes)) AS theme_code FROM dated)
    GROUP BY theme_code, month),
shares AS (SELECT c.theme_code, c.month, c.c / t.n AS s FROM counts c JOIN totals t ON c.month = t.month),
grid AS (
    SELECT DISTINCT g.theme_code, g.month
    FROM (SELECT theme_code, month FROM shares
          UNION ALL SELECT theme_code, (month + INTERVAL 1 MONTH)::DATE FROM shares) g
    JOIN totals t ON g.month = t.month)
SELECT g.theme_code, g.month, coalesce(s0.s, 0) AS share,
       CASE WHEN t1.month IS NOT NULL THEN coalesce(s0.s, 0) - coalesce(s1.s, 0) END AS change,
       (coalesce(s0.s, 0)
        + CASE WHEN t1.month IS NOT NULL THEN coalesce(s1.s, 0) ELSE 0 END
        + CASE WHEN t2.month IS NOT NULL THEN coalesce(s2.s, 0) ELSE 0 END)
       / (1 + (t1.month IS NOT NULL)::INTEGER + (t2.month IS NOT NULL)::INTEGER) AS avg3
FROM grid g
LEFT JOIN shares s0 ON s0.theme_code = g.theme_code AND s0.month = g.month
LEFT JOIN shares s1 ON s1.theme_code = g.theme_code AND s1.month = (g.month - INTERVAL 1 MONTH)::DATE
LEFT JOIN shares s2 ON s2.theme_code = g.theme_code AND s2.month = (g.month - INTERVAL 2 MONTH)::DATE
LEFT JOIN totals t1 ON t1.month = (g.month - INTERVAL 1 MONTH)::DATE
LEFT JOIN totals t2 ON t2.month = (g.month - INTERVAL 2 MONTH)::DATE
