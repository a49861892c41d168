-- Articles carrying all three theme codes.
SELECT * FROM stored_articles
WHERE list_contains(theme_codes, 'GEN_MEDIA_NOTE') AND list_contains(theme_codes, 'GEN_OFFICIAL_VOICE')
  AND list_contains(theme_codes, 'GEN_COMMENTARY')
