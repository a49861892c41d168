-- Per publication month: stored articles and those whose id has no feed row at
-- all; relevant dated feed ids (month of their earliest date) and those not stored.
WITH feed_ids AS (
    SELECT gkgrecordid AS id, date_trunc('month', min(ts))::DATE AS month
    FROM (SELECT gkgrecordid,
                 CASE WHEN regexp_matches(date, '^[0-9]{8}([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]$')
                      THEN try_strptime(date, '%Y%m%d%H%M%S') END AS ts
          FROM feed_records WHERE {relevant} AND gkgrecordid IS NOT NULL)
    WHERE ts IS NOT NULL
    GROUP BY gkgrecordid),
s AS (
    SELECT date_trunc('month', published_at)::DATE AS month, count(*) AS n_stored,
           count(*) FILTER (WHERE gkg_record_id NOT IN
               (SELECT gkgrecordid FROM feed_records WHERE gkgrecordid IS NOT NULL)) AS n_stored_not_in_feed
    FROM stored_articles WHERE published_at IS NOT NULL GROUP BY 1),
f AS (
    SELECT month, count(*) AS n_feed_ids,
           count(*) FILTER (WHERE id NOT IN (SELECT gkg_record_id FROM stored_articles)) AS n_feed_not_stored
    FROM feed_ids GROUP BY month)
SELECT coalesce(s.month, f.month) AS month,
       coalesce(s.n_stored, 0) AS n_stored, coalesce(s.n_stored_not_in_feed, 0) AS n_stored_not_in_feed,
       coalesce(f.n_feed_ids, 0) AS n_feed_ids, coalesce(f.n_feed_not_stored, 0) AS n_feed_not_stored
FROM s FULL OUTER JOIN f ON s.month = f.month
