-- Per publication day of relevant rows with a valid date: rows and distinct ids.
SELECT published_at::DATE AS day, count(*) AS n_rows, count(DISTINCT gkgrecordid) AS n_ids
FROM (SELECT gkgrecordid,
             CASE WHEN regexp_matches(date, '^[0-9]{8}([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]$')
                  THEN try_strptime(date, '%Y%m%d%H%M%S') END AS published_at
      FROM feed_records WHERE {relevant})
WHERE published_at IS NOT NULL
GROUP BY 1
