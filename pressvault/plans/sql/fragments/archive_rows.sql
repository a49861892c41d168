SELECT gkgrecordid AS gkg_record_id,
       CASE WHEN regexp_matches(date, '^[0-9]{8}([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]$')
            THEN try_strptime(date, '%Y%m%d%H%M%S') END AS published_at,
       sourcecollectionidentifier AS media_type,
       sourcecommonname AS media_outlet,
       documentidentifier AS url,
       NULL::VARCHAR AS title,
       CASE WHEN regexp_matches(split_part(v2tone, ',', 1),
                                '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
            THEN TRY_CAST(trim(split_part(v2tone, ',', 1)) AS DOUBLE) END AS tone_avg,
       v2tone AS tone_raw,
       list_sort(list_distinct(list_transform(
           list_filter(string_split(coalesce(v2themes, ''), ';'), lambda b: b <> ''),
           lambda b: regexp_replace(b, ',[0-9]+$', '')))) AS theme_codes,
       list_sort(list_distinct(list_transform(
           list_filter(string_split(coalesce(v2organizations, ''), ';'), lambda b: b <> ''),
           lambda b: regexp_replace(b, ',[0-9]+$', '')))) AS organization_names,
       list_sort(list_distinct(list_transform(
           list_filter(string_split(coalesce(v2persons, ''), ';'), lambda b: b <> ''),
           lambda b: regexp_replace(b, ',[0-9]+$', '')))) AS person_names,
       CASE WHEN len(list_filter(string_split(coalesce(v2locations, ''), ';'), lambda b: b <> '')) > 0
            THEN list_transform(list_filter(string_split(v2locations, ';'), lambda b: b <> ''), lambda b: {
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
           AS location_mentions,
       CASE WHEN len(list_filter(string_split(coalesce(amounts, ''), ';'), lambda b: b <> '')) > 0
            THEN list_transform(list_filter(string_split(amounts, ';'), lambda b: b <> ''), lambda b: CASE
           WHEN regexp_full_match(b, '([0-9.]+),(.*),([0-9]+)', 's') THEN {
               'amount': CASE WHEN regexp_full_match(regexp_extract(b, '^([0-9.]+),', 1),
                                                     '([0-9]+\.?[0-9]*|\.[0-9]+)')
                              THEN TRY_CAST(regexp_extract(b, '^([0-9.]+),', 1) AS DOUBLE) END,
               'object': regexp_extract(b, '^[0-9.]+,(.*),[0-9]+$', 1, 's'),
               'char_offset': TRY_CAST(regexp_extract(b, ',([0-9]+)$', 1, 's') AS INTEGER)}
           ELSE {'amount': NULL::DOUBLE, 'object': NULL::VARCHAR, 'char_offset': NULL::INTEGER}
           END) END AS mentioned_amounts,
       nullif(quotations, '') AS mentioned_quotes,
       CASE WHEN len(list_filter(string_split(coalesce(allnames, ''), ';'), lambda b: b <> '')) > 0
            THEN list_transform(list_filter(string_split(allnames, ';'), lambda b: b <> ''), lambda b: CASE
           WHEN regexp_full_match(b, '(.*),([0-9]+)', 's') THEN {
               'name': regexp_extract(b, '^(.*),[0-9]+$', 1, 's'),
               'char_offset': TRY_CAST(regexp_extract(b, ',([0-9]+)$', 1, 's') AS INTEGER)}
           ELSE {'name': NULL::VARCHAR, 'char_offset': NULL::INTEGER}
           END) END AS additional_names,
       TIMESTAMP '2027-01-01 00:00:00' AS loaded_at,
       'historico' AS extraction_batch_id
FROM winners
