-- One nine-field record per location block, positional, '' for a missing field;
-- integers and doubles only from text of their exact form, else NULL.
SELECT gkgrecordid, v2locations,
       CASE WHEN len(bl) > 0 THEN list_transform(bl, lambda b: {
           'location_type': CASE WHEN regexp_full_match(coalesce(string_split(b, '#')[1], ''), '\s*[+-]?[0-9]+\s*')
                                 THEN TRY_CAST(trim(string_split(b, '#')[1]) AS INTEGER) END,
           'name': coalesce(string_split(b, '#')[2], ''),
           'country_code': coalesce(string_split(b, '#')[3], ''),
           'adm1_code': nullif(coalesce(string_split(b, '#')[4], ''), ''),
           'adm2_code': nullif(coalesce(string_split(b, '#')[5], ''), ''),
           'lat': CASE WHEN regexp_full_match(coalesce(string_split(b, '#')[6], ''),
                                              '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                       THEN TRY_CAST(trim(string_split(b, '#')[6]) AS DOUBLE) END,
           'long': CASE WHEN regexp_full_match(coalesce(string_split(b, '#')[7], ''),
                                               '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                        THEN TRY_CAST(trim(string_split(b, '#')[7]) AS DOUBLE) END,
           'feature_id': coalesce(string_split(b, '#')[8], ''),
           'char_offset': CASE WHEN regexp_full_match(coalesce(string_split(b, '#')[9], ''), '\s*[+-]?[0-9]+\s*')
                               THEN TRY_CAST(trim(string_split(b, '#')[9]) AS INTEGER) END}) END
           AS location_mentions
FROM (SELECT *, list_filter(string_split(coalesce(v2locations, ''), ';'), lambda b: b <> '') AS bl
      FROM feed_records)
