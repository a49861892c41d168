-- Articles of March 2021 from either spelling of one outlet.
SELECT * FROM stored_articles
WHERE published_at >= TIMESTAMP '2021-03-01 00:00:00' AND published_at < TIMESTAMP '2021-04-01 00:00:00'
  AND media_outlet IN ('vientosur24.cl', 'VIENTOSUR24.CL')
