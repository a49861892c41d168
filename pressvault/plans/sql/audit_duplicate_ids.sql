-- Ids delivered more than once: copies, distinct versions, distinct days.
SELECT gkgrecordid, count(*) AS n_copies,
       count(DISTINCT (gkgrecordid, date, sourcecollectionidentifier, sourcecommonname,
                       documentidentifier, v2tone, v2themes, v2organizations, v2persons,
                       v2locations, amounts, quotations, allnames)) AS n_versions,
       count(DISTINCT partition_date) AS n_partitions,
       count(DISTINCT (gkgrecordid, date, sourcecollectionidentifier, sourcecommonname,
                       documentidentifier, v2tone, v2themes, v2organizations, v2persons,
                       v2locations, amounts, quotations, allnames)) > 1 AS differs
FROM feed_records
WHERE gkgrecordid IS NOT NULL
GROUP BY gkgrecordid
HAVING count(*) >= 2
