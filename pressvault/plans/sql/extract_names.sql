-- One (name, char_offset) record per name block, split at the last comma that is
-- followed only by digits; a block without such an offset is all NULL.
SELECT gkgrecordid, allnames,
       CASE WHEN len(bl) > 0 THEN list_transform(bl, lambda b: CASE
           WHEN regexp_full_match(b, '(.*),([0-9]+)', 's') THEN {
               'name': regexp_extract(b, '^(.*),[0-9]+$', 1, 's'),
               'char_offset': TRY_CAST(regexp_extract(b, ',([0-9]+)$', 1, 's') AS INTEGER)}
           ELSE {'name': NULL::VARCHAR, 'char_offset': NULL::INTEGER}
           END) END AS additional_names
FROM (SELECT *, list_filter(string_split(coalesce(allnames, ''), ';'), lambda b: b <> '') AS bl
      FROM feed_records)
