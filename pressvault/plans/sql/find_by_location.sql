-- Articles with one mention of type 4 in CI / CI05.
SELECT * FROM stored_articles
WHERE coalesce(len(list_filter(location_mentions,
          lambda m: m.country_code = 'CI' AND m.adm1_code = 'CI05' AND m.location_type = 4)) > 0, false)
