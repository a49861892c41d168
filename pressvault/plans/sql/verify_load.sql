-- Ledger rows beside article counts per month (undated articles in a NULL row).
WITH a AS (SELECT date_trunc('month', published_at)::DATE AS month_start, count(*) AS n
           FROM stored_articles GROUP BY 1)
SELECT coalesce(b.month_start, a.month_start) AS month_start, b.status, b.rows_loaded,
       coalesce(a.n, 0) AS n_articles
FROM batch_control b FULL OUTER JOIN a ON b.month_start = a.month_start
