-- Strict relevance over 2015-02-01 .. 2026-12-31: domain ends in .cl, or a
-- location block's third '#'-field is exactly CI.
SELECT *
FROM feed_records
WHERE partition_date BETWEEN DATE '2015-02-01' AND DATE '2026-12-31'
  AND (coalesce(ends_with(sourcecommonname, '.cl'), false)
       OR coalesce(len(list_filter(string_split(v2locations, ';'),
                                   lambda b: b <> '' AND split_part(b, '#', 3) = 'CI')) > 0, false))
