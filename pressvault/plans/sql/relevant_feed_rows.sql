-- Relevant feed rows delivered from 2016-01-01 through 2016-01-31, both included.
SELECT *
FROM feed_records
WHERE partition_date BETWEEN DATE '2016-01-01' AND DATE '2016-01-31'
  AND (coalesce(contains(v2locations, '#CI#'), false)
       OR coalesce(contains(sourcecommonname, '.cl'), false))
