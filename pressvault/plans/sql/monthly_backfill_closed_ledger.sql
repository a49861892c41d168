-- The monthly ledger after a backfill recording only closed months: a month whose
-- batch reads the partition of 2027-01-01 or later is loaded but not recorded.
WITH stored AS (SELECT gkg_record_id FROM stored_articles),
periods AS (
    SELECT m::DATE AS period_start, (m + INTERVAL 1 MONTH)::DATE AS period_end
    FROM generate_series(TIMESTAMP '2015-02-01', TIMESTAMP '2027-01-01', INTERVAL 1 MONTH) t(m)
    WHERE m::DATE NOT IN (SELECT month_start FROM batch_control WHERE status = 'done')),
{period_load}
SELECT coalesce(l.month_start, o.period_start) AS month_start,
       CASE WHEN o.period_start IS NULL THEN l.status WHEN o.ok THEN 'done' ELSE 'error' END AS status,
       CASE WHEN o.period_start IS NULL THEN l.rows_loaded WHEN o.ok THEN o.n
            ELSE coalesce(l.rows_loaded, 0) END AS rows_loaded,
       coalesce(l.processed_at, TIMESTAMP '2027-01-01 00:00:00') AS processed_at
FROM batch_control l FULL OUTER JOIN
     (SELECT o.* FROM outcomes o JOIN periods p USING (period_start)
      WHERE p.period_end < DATE '2027-01-01') o ON l.month_start = o.period_start
