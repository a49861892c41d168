-- Distinct organization names per feed row, one final ',digits' removed, sorted.
SELECT gkgrecordid, v2organizations,
       list_sort(list_distinct(list_transform(
           list_filter(string_split(coalesce(v2organizations, ''), ';'), lambda b: b <> ''),
           lambda b: regexp_replace(b, ',[0-9]+$', '')))) AS organization_names
FROM feed_records
