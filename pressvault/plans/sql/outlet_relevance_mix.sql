-- Per outlet with a relevant row: rows admitted by location only, outlet only, both,
-- neither; whether the domain ends in '.cl' or only contains it.
SELECT sourcecommonname AS outlet, count(*) AS n_rows,
       count(*) FILTER (WHERE a AND NOT b) AS n_location_only,
       count(*) FILTER (WHERE b AND NOT a) AS n_outlet_only,
       count(*) FILTER (WHERE a AND b) AS n_both,
       count(*) FILTER (WHERE NOT a AND NOT b) AS n_neither,
       coalesce(suffix(sourcecommonname, '.cl'), false) AS domain_match,
       coalesce(contains(sourcecommonname, '.cl') AND NOT suffix(sourcecommonname, '.cl'), false) AS look_alike
FROM (SELECT sourcecommonname, coalesce(contains(v2locations, '#CI#'), false) AS a,
             coalesce(contains(sourcecommonname, '.cl'), false) AS b
      FROM feed_records)
GROUP BY sourcecommonname
HAVING count(*) FILTER (WHERE a OR b) > 0
