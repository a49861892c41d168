tagged AS (
    SELECT f.*, p.period_start
    FROM feed_records f JOIN periods p
      ON f.partition_date BETWEEN p.period_start AND p.period_end
    WHERE {relevant}),
counts AS (SELECT period_start, count(*) AS n FROM tagged GROUP BY period_start),
ranked AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY period_start, gkgrecordid
                                     ORDER BY {completeness_order}) AS rn
        FROM tagged)
    WHERE rn = 1),
failed AS (SELECT DISTINCT period_start FROM ranked WHERE {bad_winner}),
outcomes AS (
    SELECT p.period_start, p.period_start NOT IN (SELECT period_start FROM failed) AS ok,
           coalesce(c.n, 0)::INTEGER AS n
    FROM periods p LEFT JOIN counts c USING (period_start)),
firsts AS (
    SELECT * EXCLUDE (fp) FROM (
        SELECT *, row_number() OVER (PARTITION BY gkgrecordid ORDER BY period_start) AS fp
        FROM ranked WHERE period_start NOT IN (SELECT period_start FROM failed))
    WHERE fp = 1),
winners AS (SELECT * EXCLUDE (period_start) FROM firsts WHERE gkgrecordid NOT IN (SELECT gkg_record_id FROM stored))
