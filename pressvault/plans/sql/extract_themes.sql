-- Distinct theme codes per feed row, one final ',digits' removed, sorted.
SELECT gkgrecordid, v2themes,
       list_sort(list_distinct(list_transform(
           list_filter(string_split(coalesce(v2themes, ''), ';'), lambda b: b <> ''),
           lambda b: regexp_replace(b, ',[0-9]+$', '')))) AS theme_codes
FROM feed_records
