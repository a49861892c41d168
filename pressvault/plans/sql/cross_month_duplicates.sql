-- Relevant ids whose copies arrive in partitions of two or more months.
SELECT gkgrecordid,
       min(date_trunc('month', partition_date))::DATE AS first_month,
       max(date_trunc('month', partition_date))::DATE AS last_month,
       count(DISTINCT date_trunc('month', partition_date)) AS n_months,
       count(*) AS n_copies
FROM feed_records
WHERE gkgrecordid IS NOT NULL
  AND (coalesce(contains(v2locations, '#CI#'), false)
       OR coalesce(contains(sourcecommonname, '.cl'), false))
GROUP BY gkgrecordid
HAVING count(DISTINCT date_trunc('month', partition_date)) >= 2
