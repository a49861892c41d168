-- Articles published in [2020-01-01, 2022-01-01) carrying GEN_COMMENTARY or
-- ENV_NOT_IN_FEED and with a location mention whose country code is CI.
SELECT * FROM stored_articles
WHERE published_at >= TIMESTAMP '2020-01-01' AND published_at < TIMESTAMP '2022-01-01'
  AND (list_contains(theme_codes, 'GEN_COMMENTARY') OR list_contains(theme_codes, 'ENV_NOT_IN_FEED'))
  AND len(list_filter(coalesce(location_mentions, []), lambda m: m.country_code = 'CI')) > 0
