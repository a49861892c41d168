-- Each amount with the closest named place of its article.
WITH amounts AS (
    SELECT gkg_record_id, i AS amount_no, mentioned_amounts[i] AS m
    FROM (SELECT *, unnest(range(1, len(mentioned_amounts) + 1))::INTEGER AS i FROM stored_articles)),
names AS (
    SELECT gkg_record_id, n.name AS name, n.char_offset AS place
    FROM (SELECT gkg_record_id, unnest(additional_names) AS n FROM stored_articles)
    WHERE n.char_offset IS NOT NULL AND n.name <> '')
SELECT gkg_record_id, amount_no, m.amount AS amount, m.object AS object, m.char_offset AS char_offset, name,
       abs(place::BIGINT - m.char_offset) AS distance
FROM amounts a LEFT JOIN names USING (gkg_record_id)
WHERE m.amount IS NOT NULL AND m.char_offset IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY gkg_record_id, amount_no ORDER BY abs(place::BIGINT - m.char_offset), place, name) = 1
