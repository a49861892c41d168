-- Themes over-represented by each outlet (min 10 articles), with their lift.
WITH links AS (SELECT media_outlet AS outlet, unnest(list_distinct(theme_codes)) AS theme_code FROM stored_articles),
pairs AS (SELECT outlet, theme_code, count(*) AS n_both FROM links WHERE outlet IS NOT NULL
          GROUP BY ALL HAVING count(*) >= 10),
outlets AS (SELECT media_outlet AS outlet, count(*) AS n_outlet FROM stored_articles GROUP BY 1),
themes AS (SELECT theme_code, count(*) AS n_theme FROM links GROUP BY 1),
total AS (SELECT count(*) AS n FROM stored_articles)
SELECT outlet, theme_code, n_both, n_outlet, n_theme,
       (n_both / n_outlet) / (n_theme / n) AS lift
FROM pairs JOIN outlets USING (outlet) JOIN themes USING (theme_code), total
WHERE n_both::HUGEINT * n > n_outlet::HUGEINT * n_theme
