-- Distinct person names per feed row, one final ',digits' removed, sorted.
SELECT gkgrecordid, v2persons,
       list_sort(list_distinct(list_transform(
           list_filter(string_split(coalesce(v2persons, ''), ';'), lambda b: b <> ''),
           lambda b: regexp_replace(b, ',[0-9]+$', '')))) AS person_names
FROM feed_records
