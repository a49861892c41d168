-- Articles of 2020 carrying either theme code.
SELECT * FROM stored_articles
WHERE published_at >= TIMESTAMP '2020-01-01 00:00:00' AND published_at < TIMESTAMP '2021-01-01 00:00:00'
  AND (list_contains(theme_codes, 'GEN_COMMENTARY') OR list_contains(theme_codes, 'ENV_NOT_IN_FEED'))
