-- Articles naming either of the two most frequent persons.
WITH top AS (
    SELECT v FROM (SELECT DISTINCT gkg_record_id, unnest(person_names) AS v FROM stored_articles)
    GROUP BY v ORDER BY count(*) DESC, v LIMIT 2)
SELECT * FROM stored_articles s
WHERE EXISTS (SELECT 1 FROM top WHERE list_contains(s.person_names, top.v))
