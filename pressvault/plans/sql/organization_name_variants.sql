-- Spellings of one organization name grouped by their key (NFC, lower case, trimmed,
-- inner white space runs made one space); keys with two or more spellings.
WITH links AS (SELECT DISTINCT gkg_record_id, unnest(organization_names) AS value FROM stored_articles),
per_value AS (
    SELECT value, count(*) AS n,
           regexp_replace(regexp_replace(lower(nfc_normalize(value)), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS name_key
    FROM links GROUP BY value)
SELECT k.name_key, k.canonical, k.variants, a.n_articles
FROM (SELECT name_key, list_sort(list(value)) AS variants,
             min_by(value, (-n, value)) AS canonical
      FROM per_value GROUP BY name_key HAVING count(*) >= 2) k
JOIN (SELECT p.name_key, count(DISTINCT l.gkg_record_id) AS n_articles
      FROM links l JOIN per_value p ON l.value = p.value GROUP BY p.name_key) a
  ON k.name_key = a.name_key
